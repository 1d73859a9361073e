SELECT report_no, report_name, coalesce(len(scopes), 0) AS row_count,
       coalesce(list_unique(scopes), 0)::BIGINT AS entity_years
FROM (
    SELECT 1, 'monthly_pnl', list([entity_id, year])
    FROM $monthly_pnl
    UNION ALL SELECT 2, 'profit_margins', list([entity_id, year])
    FROM $profit_margins
    UNION ALL SELECT 3, 'account_type_breakdown', list([entity_id, year])
    FROM $account_type_breakdown
    UNION ALL SELECT 4, 'top_expense_accounts', list([entity_id, year])
    FROM $top_expense_accounts
    UNION ALL SELECT 5, 'revenue_sources', list([entity_id, year])
    FROM $revenue_sources
    UNION ALL SELECT 6, 'cumulative_profit', list([entity_id, year])
    FROM $cumulative_profit
    UNION ALL SELECT 7, 'month_over_month_growth', list([entity_id, year])
    FROM $month_over_month_growth
    UNION ALL SELECT 8, 'month_ranking', list([entity_id, year])
    FROM $month_ranking
    UNION ALL SELECT 9, 'voucher_analysis', list([entity_id, year])
    FROM $voucher_analysis
    UNION ALL SELECT 10, 'quarterly_performance', list([entity_id, year])
    FROM $quarterly_performance
    UNION ALL SELECT 11, 'expense_pivot', list([entity_id, year])
    FROM $expense_pivot
    UNION ALL SELECT 12, 'working_capital', list([entity_id, year])
    FROM $working_capital
    UNION ALL SELECT 13, 'posting_anomalies', list([entity_id, year])
    FROM $posting_anomalies
    UNION ALL SELECT 14, 'tax_provision', list([entity_id, year])
    FROM $tax_provision
    UNION ALL SELECT 15, 'balance_sheet', list([entity_id, year])
    FROM $balance_sheet
    UNION ALL SELECT 16, 'health_scorecard', list([entity_id, year])
    FROM $health_scorecard
) AS reports(report_no, report_name, scopes)
