WITH moves AS (
    SELECT entity_id, account_code, make_date(year, month_no, 1) AS day,
           sum(debit) AS debits, sum(credit) AS credits,
           max(day) OVER (PARTITION BY entity_id) AS final_day
    FROM $filled_lines JOIN $calendar_months USING (month) SEMI JOIN accounts USING (account_code)
    GROUP BY 1, 2, 3
), grid AS (
    SELECT entity_id, account_code,
           unnest(generate_series(min(day), max(final_day), INTERVAL 1 MONTH))::DATE AS day
    FROM moves
    GROUP BY 1, 2
)
SELECT entity_id, account_code, year(day)::INT AS year, monthname(day) AS month,
       coalesce(sum(debits - credits) OVER (
           PARTITION BY entity_id, account_code ORDER BY day
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS opening_balance,
       coalesce(debits, 0) AS total_debit, coalesce(credits, 0) AS total_credit,
       opening_balance + total_debit - total_credit AS closing_balance
FROM grid LEFT JOIN moves USING (entity_id, account_code, day)
