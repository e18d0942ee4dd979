-- The ranked sells and buys of retirement accounts.
SELECT request_id, ticker,
       (row_number() OVER (PARTITION BY request_id
           ORDER BY required_transaction = 'buy', abs(weight * 100 - current_pct) DESC, ticker))::INT AS action_no,
       required_transaction AS side, coalesce(stock_nm, ticker) AS display_name,
       if(side = 'sell', -required_quantity, required_quantity) AS signed_quantity,
       current_pct, weight * 100 AS target_pct, target_pct - current_pct AS delta_pct
FROM rebalance_plan JOIN account_register USING (account_id)
WHERE is_irp AND required_transaction IS NOT NULL AND required_quantity > 0 AND ticker <> 'CASH'
