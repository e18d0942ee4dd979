-- Each result line with its value after the fills.
SELECT *, current_value + CASE required_transaction WHEN 'buy' THEN 1 WHEN 'sell' THEN -1 ELSE 0 END
              * coalesce(filled_quantity, 0) * current_price AS after_value
FROM rebalance_result
