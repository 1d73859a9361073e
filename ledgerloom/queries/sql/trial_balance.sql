SELECT entity_id, year, month, total_debit, total_credit, total_debit - total_credit AS gap,
       total_debit = total_credit AS balanced,
       sum(gap) OVER (PARTITION BY entity_id, year) AS year_gap
FROM $monthly_rollup
