WITH months AS $restated_months
SELECT m.entity_id, m.year, m.month, m.total_credit AS revenue,
       max(e.total_credit) FILTER (e.period = m.period - 12) AS prior_year_revenue,
       round((((m.total_credit - prior_year_revenue) * 1000000)::HUGEINT
              // nullif(prior_year_revenue * 100, 0)::HUGEINT) * 0.01, 1) AS yoy_growth_pct,
       count(*) FILTER (e.period > m.period - 12)::INT AS ttm_months,
       sum(e.total_credit) FILTER (e.period > m.period - 12) AS ttm_revenue,
       sum(e.net_profit_loss) FILTER (e.period > m.period - 12) AS ttm_profit
FROM months AS m JOIN months AS e ON e.entity_id = m.entity_id AND e.period <= m.period
GROUP BY m.entity_id, m.year, m.month, m.total_credit
