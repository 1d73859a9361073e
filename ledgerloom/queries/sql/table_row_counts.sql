SELECT 'accounts' AS table_name, count(*) AS row_count FROM accounts
UNION ALL SELECT 'transactions', count(*) FROM journal_lines
UNION ALL SELECT 'monthly_summary', count(*) FROM monthly_summary
