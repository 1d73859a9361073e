WITH periods AS $flatten_statements, links AS (
    SELECT statement_id, lag(statement_id) OVER (
               PARTITION BY entity_id, account_code, start_year ORDER BY statement_id)
               AS prev_statement_id
    FROM statement_exports SEMI JOIN periods USING (statement_id)
    QUALIFY prev_statement_id IS NOT NULL
), newer AS (
    FROM links JOIN periods USING (statement_id)
), older AS (
    SELECT links.*, periods.* EXCLUDE (statement_id)
    FROM links JOIN periods ON periods.statement_id = prev_statement_id
)
SELECT statement_id, period_pos, prev_statement_id,
       CASE WHEN o.month IS NULL THEN 'added' WHEN n.month IS NULL THEN 'removed'
            ELSE 'changed' END AS change_kind,
       coalesce(n.month, o.month) AS month,
       coalesce(n.debit_amount, 0) - coalesce(o.debit_amount, 0) AS debit_change,
       coalesce(n.credit_amount, 0) - coalesce(o.credit_amount, 0) AS credit_change,
       coalesce(n.closing_balance, 0) - coalesce(o.closing_balance, 0) AS closing_change
FROM newer AS n FULL JOIN older AS o USING (statement_id, prev_statement_id, period_pos)
WHERE n.month IS DISTINCT FROM o.month
   OR debit_change <> 0 OR credit_change <> 0 OR closing_change <> 0
