WITH results AS (
    SELECT entity_id, year, sum(total_credit) AS revenue, sum(total_debit) AS expenses,
           (sum(net_profit_loss) * 100)::HUGEINT AS cents,
           list(net_profit_loss ORDER BY net_profit_loss) AS nets, max(closing_balance) AS peak
    FROM monthly_summary
    GROUP BY ALL
), movements AS (
    SELECT entity_id, year, account_type, sum(debit) - sum(credit) AS net
    FROM journal_lines JOIN accounts USING (account_code)
    GROUP BY ALL
)
SELECT entity_id, year, revenue AS annual_revenue, expenses AS annual_expenses,
       cents * 0.01 AS annual_profit,
       round((cents * 100000 // nullif(revenue * 100, 0)::HUGEINT) * 0.001, 2)
           AS net_profit_margin_pct,
       round((cents * 10 // len(nets)) * 0.001, 2) AS avg_monthly_profit,
       nets[-1] AS best_month_profit, nets[1] AS worst_month_profit, peak AS year_end_balance,
       owned.net AS total_assets, -owed.net AS total_liabilities,
       round(((owned.net * 100000)::HUGEINT // nullif(-owed.net * 100, 0)::HUGEINT) * 0.001, 2)
           AS debt_to_asset_ratio,
       if(cents > 0, 'PROFITABLE YEAR', 'LOSS YEAR') AS year_status
FROM results
LEFT JOIN (FROM movements WHERE account_type = 'Asset') AS owned USING (entity_id, year)
LEFT JOIN (FROM movements WHERE account_type = 'Liability') AS owed USING (entity_id, year)
