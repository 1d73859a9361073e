SELECT entity_id, category, count(*) AS line_count, sum(debit) AS total_debit,
       max(debit) AS largest_debit, min(txn_date) AS first_date, max(txn_date) AS last_date
FROM journal_lines JOIN (FROM accounts WHERE account_type = 'Expense') USING (account_code)
WHERE voucher_type = 'Payment' AND date_trunc('quarter', txn_date) = DATE '2024-01-01'
GROUP BY ALL
