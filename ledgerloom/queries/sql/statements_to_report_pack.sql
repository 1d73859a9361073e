WITH journal_lines AS MATERIALIZED (
    SELECT *, row_number() OVER () AS txn_id, 'Journal' AS voucher_type FROM $statements_to_journal
), monthly_summary AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY entity_id, year, month_no) AS summary_id, entity_id, month,
           year, total_debit, total_credit, closing_balance, net_profit_loss
    FROM $newest_periods
    WHERE account_code = 'ALL'
), stored_rows AS (
    SELECT entity_id, year, 'line' AS kind FROM journal_lines
    UNION ALL SELECT entity_id, year, 'summary' FROM monthly_summary
    UNION ALL SELECT entity_id, year, 'report' FROM $monthly_pnl
    UNION ALL SELECT entity_id, year, 'report' FROM $profit_margins
    UNION ALL SELECT entity_id, year, 'report' FROM $account_type_breakdown
    UNION ALL SELECT entity_id, year, 'report' FROM $top_expense_accounts
    UNION ALL SELECT entity_id, year, 'report' FROM $revenue_sources
    UNION ALL SELECT entity_id, year, 'report' FROM $cumulative_profit
    UNION ALL SELECT entity_id, year, 'report' FROM $month_over_month_growth
    UNION ALL SELECT entity_id, year, 'report' FROM $month_ranking
    UNION ALL SELECT entity_id, year, 'report' FROM $voucher_analysis
    UNION ALL SELECT entity_id, year, 'report' FROM $quarterly_performance
    UNION ALL SELECT entity_id, year, 'report' FROM $expense_pivot
    UNION ALL SELECT entity_id, year, 'report' FROM $working_capital
    UNION ALL SELECT entity_id, year, 'report' FROM $posting_anomalies
    UNION ALL SELECT entity_id, year, 'report' FROM $tax_provision
    UNION ALL SELECT entity_id, year, 'report' FROM $balance_sheet
    UNION ALL SELECT entity_id, year, 'report' FROM $health_scorecard
)
SELECT *
FROM (
    SELECT entity_id, year, count(*) FILTER (kind = 'line') AS line_count,
           count(*) FILTER (kind = 'summary') AS summary_rows,
           count(*) FILTER (kind = 'report') AS report_rows
    FROM stored_rows
    GROUP BY entity_id, year
)
LEFT JOIN $health_scorecard USING (entity_id, year)
