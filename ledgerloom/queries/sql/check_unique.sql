SELECT key_name, key_value, count(*) AS occurrences
FROM (
    SELECT 'txn_id' AS key_name, txn_id::VARCHAR AS key_value FROM journal_lines
    UNION ALL SELECT 'txn_id', txn_id::VARCHAR FROM journal_feed WHERE txn_id IS NOT NULL
    UNION ALL SELECT 'account_code', account_code FROM accounts
    UNION ALL SELECT 'summary_period', entity_id || '|' || year || '|' || month FROM monthly_summary
)
GROUP BY ALL
HAVING occurrences > 1
