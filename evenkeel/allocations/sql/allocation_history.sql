-- Stretches of consecutive sound sheets that give a ticker the same weight.
WITH editions AS (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY saved_at) AS edition
    FROM (SELECT account_id, saved_at, max(sheet_id) AS sheet_id
          FROM sheets JOIN allocation_validate USING (sheet_id, account_id)
          WHERE verdict = 'ok' GROUP BY ALL)
), listed AS (
    SELECT account_id, ticker, weight, saved_at, edition,
           edition - row_number() OVER (PARTITION BY account_id, ticker, weight ORDER BY edition) AS island
    FROM editions JOIN allocation_load USING (sheet_id, account_id)
), stretches AS (
    SELECT account_id, ticker, weight, min(saved_at) AS valid_from, max(edition) + 1 AS edition
    FROM listed GROUP BY account_id, ticker, weight, island
)
SELECT account_id, ticker, valid_from, editions.saved_at AS valid_to, stretches.weight,
       CASE WHEN listed.weight IS NOT NULL THEN 'changed'
            WHEN valid_to IS NOT NULL THEN 'removed' END AS ended_by
FROM stretches
LEFT JOIN editions USING (account_id, edition)
LEFT JOIN listed USING (account_id, edition, ticker)
