SELECT entity_id, count(*)::INT AS months, regr_intercept(cost, revenue) AS fixed_cost,
       regr_slope(cost, revenue) AS variable_rate,
       if(min(cost) < max(cost), corr(cost, revenue) ** 2, NULL) AS r_squared,
       if(fixed_cost > 0 AND variable_rate < 1, fixed_cost / (1 - variable_rate), NULL)
           AS break_even_revenue
FROM (
    SELECT entity_id, sales + services AS revenue,
           cogs + salaries + rent + marketing + depreciation + interest + misc AS cost
    FROM $derive_accruals
)
GROUP BY entity_id
HAVING count(*) >= 3 AND min(revenue) < max(revenue)
