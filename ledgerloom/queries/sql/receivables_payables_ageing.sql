WITH items AS (
    SELECT *, if(account_code = '1002', debit - credit, credit - debit) AS amount,
           greatest(amount, 0) AS charge, DATE '2024-12-31' - txn_date AS days
    FROM $filled_lines
    WHERE account_code IN ('1002', '2001') AND days >= 0
), settled AS (
    SELECT *, least(charge, greatest(0,
               sum(charge) OVER (account ORDER BY txn_date, txn_id)
               - sum(charge - amount) OVER account)) AS unpaid
    FROM items
    WINDOW account AS (PARTITION BY entity_id, account_code)
)
SELECT entity_id, account_code, sum(if(days <= 30, unpaid, 0)) AS days_0_30,
       sum(if(days BETWEEN 31 AND 60, unpaid, 0)) AS days_31_60,
       sum(if(days BETWEEN 61 AND 90, unpaid, 0)) AS days_61_90,
       sum(if(days > 90, unpaid, 0)) AS days_over_90, greatest(0, -sum(amount)) AS unapplied
FROM settled
GROUP BY ALL
