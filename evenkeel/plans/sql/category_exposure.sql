-- Held and targeted money by category, from each account's latest plan.
WITH lines AS (
    SELECT account_id, coalesce(trim(category_1, ' '), '') AS major,
           coalesce(trim(category_2, ' '), '') AS minor, current_value AS held, target_value AS wanted
    FROM rebalance_plan JOIN ready_requests USING (request_id, account_id) WHERE is_newest
)
SELECT ['detail', 'category', NULL, 'all'][grouping(major, minor) + 1] AS group_level,
       coalesce(major, '') AS category_1, coalesce(minor, '') AS category_2,
       count(DISTINCT account_id) AS accounts, count(*) AS plan_rows,
       sum(held) AS current_value, sum(wanted) AS target_value,
       sum(held) / (SELECT sum(held) FROM lines HAVING sum(held) > 0) AS current_share
FROM lines GROUP BY ROLLUP (major, minor) HAVING count(*) > 0
