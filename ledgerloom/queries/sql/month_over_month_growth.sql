SELECT summary_id, entity_id, year, month, total_credit AS revenue,
       r0 * 0.01 AS prev_month_revenue, (r - r0) * 0.01 AS revenue_change,
       round(((r - r0) * 10000 // nullif(r0, 0)) * 0.01, 1) AS revenue_growth_pct,
       net_profit_loss AS net_profit,
       round(((p - p0) * 10000 // nullif(abs(p0), 0)) * 0.01, 1) AS profit_growth_pct
FROM (
    SELECT *, (total_credit * 100)::HUGEINT AS r, (net_profit_loss * 100)::HUGEINT AS p,
           lag(r) OVER loaded AS r0, lag(p) OVER loaded AS p0
    FROM monthly_summary
    WINDOW loaded AS (PARTITION BY entity_id, year ORDER BY summary_id)
)
