SELECT *, year * 12 + month_no AS period
FROM monthly_summary JOIN $calendar_months USING (month)
QUALIFY summary_id = max(summary_id) OVER (PARTITION BY entity_id, year, month)
