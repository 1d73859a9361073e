SELECT entity_id, year, industry, profit * 0.01 AS annual_profit,
       rank() OVER (PARTITION BY year ORDER BY profit DESC) AS overall_rank,
       rank() OVER (peers ORDER BY profit DESC) AS industry_rank,
       round((profit * 100000 // nullif(revenue, 0)) * 0.001, 2) AS margin_pct,
       round((sum(profit) OVER peers * 100000 // nullif(sum(revenue) OVER peers, 0)) * 0.001, 2)
           AS industry_margin_pct
FROM (
    SELECT entity_id, year, coalesce(industry, 'Unknown') AS industry,
           (sum(net_profit_loss) * 100)::HUGEINT AS profit,
           (sum(total_credit) * 100)::HUGEINT AS revenue
    FROM monthly_summary LEFT JOIN entities USING (entity_id)
    GROUP BY ALL
)
WINDOW peers AS (PARTITION BY year, industry)
