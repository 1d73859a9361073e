SELECT entity_id, year, month, statement_id, total_credit AS total_revenue,
       total_debit AS total_expenses, net_profit_loss AS net_profit, closing_balance,
       if(net_profit < 0, 'Loss', 'Profitable') AS month_status,
       net_profit = 0 AS sides_equal,
       abs(closing_balance - balance_before - net_profit) <= 0.01 AS balance_ok
FROM $newest_periods
WHERE account_code = 'ALL'
