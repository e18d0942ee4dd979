-- Plan and order outcome side by side.
SELECT request_id, ticker, account_id, stock_nm, weight, current_price, current_value,
       required_transaction, line.required_quantity, plan_order, enable_quantity, requested_quantity,
       filled_quantity, filled_quantity AS transaction_quantity, skipped_reason, is_success,
       response_msg, transaction_order
FROM rebalance_plan line JOIN account_register USING (account_id)
LEFT JOIN (SELECT * FROM sell_orders UNION ALL BY NAME SELECT * FROM buy_orders) USING (request_id, ticker)
WHERE NOT is_irp
