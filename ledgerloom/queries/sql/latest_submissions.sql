SELECT * REPLACE (date_trunc('month', base_date)::DATE AS base_date),
       year(base_date)::INT AS year, monthname(base_date) AS month
FROM monthly_measures AS m
QUALIFY row_number() OVER (
    PARTITION BY entity_id, date_trunc('month', m.base_date) ORDER BY submission_id DESC) = 1
