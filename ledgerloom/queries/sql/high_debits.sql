SELECT txn_id, entity_id, year, txn_date, month, account_name, debit,
       round(((debits * 1000)::HUGEINT // n) * 0.001, 2) AS avg_debit, 'HIGH DEBIT' AS flag
FROM (
    SELECT *, sum(debit) OVER peers AS debits, count(*) OVER peers AS n
    FROM journal_lines
    WHERE debit > 0
    WINDOW peers AS (PARTITION BY entity_id, year, account_name)
)
WHERE 2 * n * debit > 3 * debits
QUALIFY row_number() OVER (PARTITION BY entity_id, year ORDER BY debit DESC, txn_id) <= 10
