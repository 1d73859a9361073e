SELECT entity_id, year, month, count(*) OVER timeline::INT AS period_no,
       500000 + sum(net_profit_loss) OVER timeline - net_profit_loss AS opening_balance,
       net_profit_loss, opening_balance + net_profit_loss AS closing_balance
FROM $monthly_rollup JOIN $calendar_months USING (month)
WINDOW timeline AS (PARTITION BY entity_id ORDER BY year, month_no)
