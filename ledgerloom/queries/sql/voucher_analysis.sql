SELECT entity_id, year, voucher_type, n AS transaction_count, total_debit, total_credit,
       round((value_cents * 10 // nullif(valued, 0)) * 0.001, 2) AS avg_txn_value,
       round((n * 100000 // sum(n) OVER (PARTITION BY entity_id, year)) * 0.001, 2)
           AS pct_of_transactions
FROM (
    SELECT entity_id, year, voucher_type, count(*) AS n,
           sum(debit) AS total_debit, sum(credit) AS total_credit,
           count(*) FILTER (debit > 0 OR credit > 0) AS valued,
           (sum(if(debit > 0, debit, greatest(credit, 0))) * 100)::HUGEINT AS value_cents
    FROM journal_lines
    GROUP BY ALL
)
