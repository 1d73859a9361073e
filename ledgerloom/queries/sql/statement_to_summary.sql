SELECT statement_id, period_pos, entity_id, account_code, month, month_no,
       (start_year + count(*) FILTER (month_no < month_before)
           OVER (PARTITION BY statement_id ORDER BY period_pos))::INT AS year,
       debit_amount AS total_debit, credit_amount AS total_credit, closing_balance,
       credit_amount - debit_amount AS net_profit_loss
FROM (
    SELECT periods.*, account_code, start_year, month_no,
           lag(month_no IGNORE NULLS) OVER (PARTITION BY statement_id ORDER BY period_pos)
               AS month_before
    FROM $flatten_statements AS periods
    JOIN statement_exports USING (statement_id)
    LEFT JOIN $calendar_months USING (month)
)
