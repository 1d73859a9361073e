WITH periods AS $flatten_statements
SELECT * EXCLUDE (entity_id) FROM periods
UNION ALL
SELECT statement_id, count(*)::INT + 1, 'Total', sum(debit_amount), sum(credit_amount),
       last(closing_balance ORDER BY period_pos)
FROM periods
GROUP BY statement_id
