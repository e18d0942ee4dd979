-- The sheet that each request's account had saved last by then.
SELECT request_id, requested_at, sheet_id
FROM requests JOIN sheets USING (account_id) WHERE saved_at <= requested_at
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY saved_at DESC, sheet_id DESC) = 1
