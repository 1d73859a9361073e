SELECT summary_id, entity_id, year, month, total_credit AS revenue, net_profit_loss AS net_profit,
       round((net_cents * 100000 // base) * 0.001, 2) AS profit_margin_pct,
       round((debit_cents * 100000 // base) * 0.001, 2) AS expense_ratio_pct
FROM (
    SELECT *, (net_profit_loss * 100)::HUGEINT AS net_cents,
           (total_debit * 100)::HUGEINT AS debit_cents,
           nullif(total_credit * 100, 0)::HUGEINT AS base
    FROM monthly_summary
)
