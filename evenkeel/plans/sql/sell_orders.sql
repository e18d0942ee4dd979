-- Each planned sell, sized by what may be sold.
SELECT request_id, ticker, transaction_order, required_quantity, sellable_quantity AS enable_quantity,
       CASE WHEN skipped_reason IS NULL THEN least(required_quantity, sellable_quantity)
            ELSE 0 END AS requested_quantity,
       CASE WHEN accepted THEN requested_quantity ELSE 0 END AS filled_quantity, skipped_reason,
       CASE WHEN skipped_reason IS NULL THEN accepted END AS is_success,
       CASE WHEN skipped_reason IS NULL THEN msg1 END AS response_msg
FROM (SELECT *, CASE WHEN is_test THEN 'test_mode' WHEN sellable_quantity IS NULL THEN 'no_capacity'
                     WHEN least(required_quantity, sellable_quantity) <= 0 THEN 'zero_quantity'
                END AS skipped_reason
      FROM order_inputs WHERE required_transaction = 'sell')
