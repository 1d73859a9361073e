SELECT txn_id, entity_id, account_code, debit, count(*) OVER history AS prior_lines,
       round(((sum(debit) OVER history * 1000)::HUGEINT // nullif(prior_lines, 0)) * 0.001, 2)
           AS prior_avg_debit
FROM journal_lines
WHERE debit > 0
WINDOW history AS (
    PARTITION BY entity_id, account_code ORDER BY txn_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY debit * prior_lines > 2 * sum(debit) OVER history
