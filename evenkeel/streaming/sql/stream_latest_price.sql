-- Each ticker's latest usable price.
SELECT * FROM usable_quotes QUALIFY quoted_at = max(quoted_at) OVER (PARTITION BY ticker)
