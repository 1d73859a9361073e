SELECT entity_id, year, 'Q' || ((month_no + 2) // 3) AS quarter,
       sum(total_credit) AS quarterly_revenue, sum(total_debit) AS quarterly_expenses,
       sum(net_profit_loss) AS quarterly_profit,
       round(((quarterly_profit * 10000000)::HUGEINT
              // nullif(quarterly_revenue * 100, 0)::HUGEINT) * 0.001, 2) AS profit_margin_pct,
       count(*) AS months_included
FROM monthly_summary LEFT JOIN $calendar_months USING (month)
GROUP BY 1, 2, 3
