WITH stripped AS (
    SELECT *, [regexp_replace(text, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+\z', '', 'g')
               FOR text IN [month, txn_type, account_code]] AS texts
    FROM journal_lines
), standard AS (
    SELECT line.* EXCLUDE (month, txn_type, account_code, account_name), calendar.month,
           CASE WHEN lower(texts[2]) IN ('debit', 'dr') THEN 'Debit'
                WHEN lower(texts[2]) IN ('credit', 'cr') THEN 'Credit' END AS txn_type,
           accounts.account_code, accounts.account_name,
           [line.month, line.txn_type, line.account_code, line.account_name] AS entered
    FROM stripped AS line
    LEFT JOIN accounts ON accounts.account_code = texts[3]
    LEFT JOIN $calendar_months AS calendar
        ON lower(texts[1]) IN (lower(calendar.month), lower(calendar.month[:3]))
), judged AS (
    SELECT standard.*, original_txn_id,
           CASE WHEN account_code IS NULL THEN 'unknown_account'
                WHEN month IS NULL THEN 'bad_month'
                WHEN txn_type IS NULL THEN 'bad_side'
                WHEN original_txn_id IS NOT NULL THEN 'duplicate'
                WHEN entered = [month, txn_type, account_code, account_name] THEN 'clean'
                ELSE 'repaired' END AS outcome
    FROM standard
    LEFT JOIN (
        WITH journal_lines AS (
            FROM standard
            WHERE account_code IS NOT NULL AND month IS NOT NULL AND txn_type IS NOT NULL
        )
        FROM $duplicate_postings
    ) USING (txn_id)
)
SELECT txn_id, outcome, original_txn_id, month, txn_type, account_code, account_name, debit, credit
FROM judged
WHERE outcome IN ('clean', 'repaired')
UNION ALL BY NAME
SELECT txn_id, outcome, original_txn_id FROM judged WHERE outcome NOT IN ('clean', 'repaired')
