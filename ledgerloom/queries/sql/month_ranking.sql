SELECT *, ['High Performance', 'Average', 'Needs Improvement'][performance_tier]
              AS performance_label
FROM (
    SELECT summary_id, entity_id, year, month,
           net_profit_loss AS net_profit, total_credit AS revenue,
           rank() OVER (scope ORDER BY net_profit DESC)::INT AS profit_rank,
           rank() OVER (scope ORDER BY revenue DESC)::INT AS revenue_rank,
           ntile(3) OVER (scope ORDER BY net_profit DESC, summary_id)::INT AS performance_tier
    FROM monthly_summary
    WINDOW scope AS (PARTITION BY entity_id, year)
)
