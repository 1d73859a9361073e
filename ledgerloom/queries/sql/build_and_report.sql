SELECT entity_id, year, sum(credit) AS revenue, sum(debit) AS expenses,
       revenue - expenses AS profit,
       round(((profit * 10000000)::HUGEINT // nullif(revenue * 100, 0)::HUGEINT) * 0.001, 2)
           AS margin_pct,
       max(balance) AS yr_end_balance, if(profit > 0, 'PROFITABLE YEAR', 'LOSS YEAR') AS status
FROM (
    SELECT *, 500000 + sum(credit - debit) OVER (PARTITION BY entity_id ORDER BY year, month_no)
                  AS balance
    FROM $expand_postings JOIN $calendar_months USING (month)
)
GROUP BY entity_id, year
