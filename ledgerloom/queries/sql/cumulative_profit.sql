SELECT summary_id, entity_id, year, month, total_credit AS monthly_revenue,
       total_debit AS monthly_expense, net_profit_loss AS monthly_net,
       (SELECT sum(e.net_profit_loss) FROM monthly_summary AS e
        WHERE e.entity_id = s.entity_id AND e.year = s.year AND e.summary_id <= s.summary_id)
           AS cumulative_profit,
       closing_balance
FROM monthly_summary AS s
