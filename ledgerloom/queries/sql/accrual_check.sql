WITH line AS $filled_lines, parts AS (
    SELECT *, 'tax' AS accrual, 0.15 AS rate,
           if(account_code IN ('4001', '4002'), credit, 0) AS base,
           if(account_code = '2003', credit, 0) AS accrued
    FROM line
    UNION ALL
    SELECT *, 'receivables', 0.30,
           if(account_code = '4001', credit, 0), if(account_code = '1002', debit, 0)
    FROM line
    UNION ALL
    SELECT *, 'payables', 0.40,
           if(account_code = '5001', debit, 0), if(account_code = '2001', credit, 0)
    FROM line
)
SELECT entity_id, year, month, accrual, sum(base) AS base_amount,
       round(base_amount * rate, 2) AS expected, sum(accrued) AS booked,
       expected - booked AS shortfall
FROM parts
GROUP BY entity_id, year, month, accrual, rate
HAVING abs(shortfall) > 0.01
