SELECT 'transactions' AS table_name, count(account_id) AS loaded_rows,
       count(*) - count(account_id) AS rejected_rows,
       coalesce(sum(debit) FILTER (account_id IS NOT NULL), 0) AS total_debit,
       coalesce(sum(credit) FILTER (account_id IS NOT NULL), 0) AS total_credit
FROM journal_lines LEFT JOIN accounts USING (account_code)
UNION ALL
SELECT 'accounts', count(*), 0, 0, 0 FROM accounts
UNION ALL
SELECT 'monthly_summary', count(*), 0, coalesce(sum(total_debit), 0), coalesce(sum(total_credit), 0)
FROM monthly_summary
