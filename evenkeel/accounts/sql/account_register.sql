-- Each account's number in pieces, its class, and what its entry lacks.
SELECT account_id,
       CASE WHEN account_number LIKE '%-%' THEN split_part(account_number, '-', 1) END AS prefix,
       CASE WHEN account_number LIKE '%-%' THEN split_part(account_number, '-', 2) END AS postfix,
       CASE postfix WHEN '01' THEN 'general' WHEN '22' THEN 'pension_savings' WHEN '29' THEN 'irp'
            ELSE 'other' END AS account_class,
       account_class = 'irp' AS is_irp,
       CASE WHEN user_id IS NULL OR account_number IS NULL OR account_number = '' THEN 'missing_key'
            WHEN account_number NOT LIKE '%-%' THEN 'bad_number' END AS problem
FROM broker_accounts
