SELECT entity_id, year, account_name, category, cents * 0.01 AS total_expense,
       round((cents * 100000 // sum(cents) OVER (PARTITION BY entity_id, year)) * 0.001, 2)
           AS pct_of_total_expense,
       round((cents * 10 // n) * 0.001, 2) AS avg_monthly_expense
FROM (
    SELECT entity_id, year, line.account_name, category,
           (sum(debit) * 100)::HUGEINT AS cents, count(*) AS n
    FROM journal_lines AS line JOIN accounts USING (account_code)
    WHERE debit > 0 AND account_type = 'Expense'
    GROUP BY ALL
)
