"""Explicit schemas for the landed tables.

Types are never inferred: tickers such as ``0123E4`` and the broker's numeric fields must remain strings.
"""

LANDING_SCHEMAS = {
    "broker_accounts": """
        account_id BIGINT, account_type STRING, user_id BIGINT, account_number STRING,
        buffer_cash BIGINT, sell_to_buy_wait_seconds INT, buy_cash_safety_ratio DOUBLE""",
    "run_requests": """
        request_id BIGINT, account_id BIGINT, requested_at TIMESTAMP,
        is_test BOOLEAN, is_force BOOLEAN, app_amount BIGINT""",
    "allocation_sheets": """
        sheet_id BIGINT, account_id BIGINT, saved_at TIMESTAMP, cells ARRAY<ARRAY<STRING>>""",
    "balance_pages": """
        call_id BIGINT, request_id BIGINT, phase STRING, fetched_at TIMESTAMP, tr_id STRING,
        acnt_prdt_cd STRING, acca_dvsn_cd STRING, inqr_dvsn STRING, page_no INT,
        ctx_area_nk100 STRING, http_status INT, tr_cont STRING, payload STRING""",
    "order_capacity": """
        call_id BIGINT, request_id BIGINT, call_kind STRING, ticker STRING, ord_dvsn STRING,
        ord_unpr STRING, fetched_at TIMESTAMP, rt_cd STRING, ord_psbl_cash STRING,
        ruse_psbl_amt STRING, psbl_qty_calc_unpr STRING, nrcvb_buy_amt STRING,
        max_buy_amt STRING, max_buy_qty STRING, ord_psbl_qty STRING""",
    "order_responses": """
        call_id BIGINT, request_id BIGINT, ticker STRING, fetched_at TIMESTAMP,
        rt_cd STRING, msg1 STRING""",
    "oversea_pages": """
        call_id BIGINT, request_id BIGINT, exchange_code STRING, call_kind STRING, page_no INT,
        fetched_at TIMESTAMP, rt_cd STRING, tr_cont STRING,
        output1 ARRAY<STRUCT<
            ovrs_pdno: STRING, ovrs_item_name: STRING, ovrs_cblc_qty: STRING, now_pric2: STRING>>,
        output2 ARRAY<STRUCT<crcy_cd: STRING, frcr_evlu_amt2: STRING, frst_bltn_exrt: STRING>>""",
    "price_quotes": """
        quote_id BIGINT, ticker STRING, quoted_at TIMESTAMP, rt_cd STRING, stck_prpr STRING""",
    "trade_log": """
        account_id BIGINT, run_id STRING, row_type STRING, run_status STRING,
        update_dt TIMESTAMP, reg_date DATE, ticker STRING, stock_nm STRING, category_1 STRING,
        category_2 STRING, currency_type STRING, weight DOUBLE, current_price DOUBLE,
        current_quantity DOUBLE, current_value DOUBLE, current_pct DOUBLE,
        required_transaction STRING, required_quantity BIGINT, enable_quantity BIGINT,
        requested_quantity BIGINT, filled_quantity BIGINT, transaction_quantity BIGINT,
        skipped_reason STRING, is_success BOOLEAN, response_msg STRING, transaction_order BIGINT""",
    "fill_notices": """
        notice_id BIGINT, account_id BIGINT, order_no BIGINT, ticker STRING, side STRING,
        noticed_at TIMESTAMP, notice_kind STRING, order_quantity BIGINT, fill_quantity BIGINT,
        fill_price BIGINT""",
    "market_calendar": "bass_dt STRING, opnd_yn STRING, sttl_day_yn STRING",
    "exchange_markets": """
        market_name STRING, quote_code STRING, balance_code STRING, order_code STRING,
        currency_code STRING""",
}

# Schema of the trade log in the job's workspace. The extra columns are null for imported rows.
LOG_SCHEMA = f"""{LANDING_SCHEMAS["trade_log"]},
    request_id BIGINT, entry_no INT, account_type STRING, target_value DOUBLE,
    required_value DOUBLE, is_liquidation BOOLEAN, plan_order INT"""

# An account's requests are processed in this order.
REQUEST_ORDER = ("requested_at", "request_id")
