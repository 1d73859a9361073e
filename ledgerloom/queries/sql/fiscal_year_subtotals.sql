SELECT entity_id, fiscal_year,
       (3 - bit_count(grouping(account_type, category, account_code)))::INT AS level,
       account_type, category, account_code,
       count(*) AS line_count, sum(debit) AS total_debit, sum(credit) AS total_credit
FROM (
    SELECT *, if(month_no >= 4, year, year - 1) AS fiscal_year
    FROM $filled_lines JOIN $calendar_months USING (month) JOIN accounts USING (account_code)
)
GROUP BY entity_id, fiscal_year, ROLLUP (account_type, category, account_code)
