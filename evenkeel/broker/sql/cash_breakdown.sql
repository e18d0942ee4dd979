-- The cash and valuation figures on the first page of each balance.
WITH figures AS (
    SELECT request_id, phase,
           integer_text(summary ->> 'dnca_tot_amt') AS dnca_tot_amt,
           integer_text(summary ->> 'nxdy_excc_amt') AS nxdy_excc_amt,
           integer_text(summary ->> 'prvs_rcdl_excc_amt') AS prvs_rcdl_excc_amt,
           integer_text(summary ->> 'scts_evlu_amt') AS scts_evlu_amt,
           integer_text(summary ->> 'tot_evlu_amt') AS tot_evlu_amt,
           coalesce(integer_text(summary ->> 'thdt_buy_amt'), 0) AS thdt_buy_amt,
           coalesce(integer_text(summary ->> 'thdt_sll_amt'), 0) AS thdt_sll_amt,
           CASE WHEN dnca_tot_amt IS NULL THEN 'dnca_tot_amt'
                WHEN nxdy_excc_amt IS NULL THEN 'nxdy_excc_amt'
                WHEN prvs_rcdl_excc_amt IS NULL THEN 'prvs_rcdl_excc_amt'
                WHEN scts_evlu_amt IS NULL THEN 'scts_evlu_amt'
                WHEN tot_evlu_amt IS NULL THEN 'tot_evlu_amt' END AS bad_field
    FROM chosen_pages WHERE page_no = 1
)
SELECT * FROM figures WHERE bad_field IS NULL
UNION ALL BY NAME
SELECT request_id, phase, bad_field FROM figures WHERE bad_field IS NOT NULL
