SELECT entity_id, year, month, count(*) AS line_count,
       count(*) FILTER (txn_date < opens) AS dated_before,
       count(*) FILTER (txn_date > closes) AS dated_after,
       count(*) FILTER (entered > closes) AS entered_after,
       sum(if(txn_date BETWEEN opens AND closes, 0, worth)) AS misdated_value,
       sum(if(entered > closes, worth, 0)) AS late_value,
       max(entered - txn_date)::INT AS max_entry_lag_days
FROM (
    SELECT *, make_date(year, month_no, 1) AS opens, last_day(opens) AS closes,
           posted_at::DATE AS entered, abs(debit) + abs(credit) AS worth
    FROM $filled_lines JOIN $calendar_months USING (month)
)
GROUP BY ALL
