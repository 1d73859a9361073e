SELECT summary_id, entity_id, year, month, total_credit AS total_revenue,
       total_debit AS total_expenses, net_profit_loss AS net_profit, closing_balance,
       if(net_profit_loss < 0, 'Loss', 'Profitable') AS month_status
FROM monthly_summary
