SELECT entity_id, account_code, start_year, statement_id, count(*) OVER statement AS versions,
       period_rows, total_debit, total_credit, closing_balance
FROM (
    SELECT statement_id, count(*)::INT AS period_rows, sum(debit_amount) AS total_debit,
           sum(credit_amount) AS total_credit,
           last(closing_balance ORDER BY period_pos) AS closing_balance
    FROM $flatten_statements
    GROUP BY statement_id
) JOIN statement_exports USING (statement_id)
WINDOW statement AS (PARTITION BY entity_id, account_code, start_year)
QUALIFY statement_id = max(statement_id) OVER statement
