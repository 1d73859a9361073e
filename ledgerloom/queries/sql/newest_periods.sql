SELECT *
FROM (
    SELECT *, lag(closing_balance) OVER (PARTITION BY statement_id ORDER BY period_pos)
                  AS balance_before
    FROM $statement_to_summary
)
WHERE month_no IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY entity_id, account_code, year, month
    ORDER BY statement_id DESC, period_pos DESC) = 1
