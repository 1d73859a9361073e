SELECT entity_id, year, month, summary_id,
       CASE WHEN summary_id IS NULL THEN 'ledger_only'
            WHEN line_count IS NULL THEN 'summary_only' ELSE 'both' END AS presence,
       balance_gap, abs(balance_gap) <= 0.01 AS balance_ok,
       coalesce(s.total_debit, 0) - coalesce(l.total_debit, 0) AS debit_gap,
       coalesce(s.total_credit, 0) - coalesce(l.total_credit, 0) AS credit_gap,
       greatest(abs(debit_gap), abs(credit_gap)) <= 0.01 AS ledger_ok
FROM (
    SELECT *, closing_balance - total_credit + total_debit - lag(closing_balance, 1, 500000)
                  OVER (PARTITION BY entity_id ORDER BY summary_id) AS balance_gap
    FROM monthly_summary
) AS s FULL JOIN $monthly_rollup AS l USING (entity_id, year, month)
