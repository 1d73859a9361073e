SELECT year, month, count(*) AS entity_count,
       count(*) FILTER (net_profit_loss < 0) AS loss_entities,
       sum(total_credit) AS total_revenue, sum(total_debit) AS total_expenses,
       sum(net_profit_loss) AS net_profit,
       round(((net_profit * 10000000)::HUGEINT // nullif(total_revenue * 100, 0)::HUGEINT) * 0.001,
             2) AS profit_margin_pct,
       quantile_disc(net_profit_loss, 0.5) AS median_profit,
       sum(net_profit) OVER (ORDER BY period) AS cumulative_profit
FROM $restated_months
GROUP BY year, month, period
