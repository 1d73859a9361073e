WITH periods AS $statement_to_summary
SELECT p.* EXCLUDE (month_no, net_profit_loss), p.net_profit_loss = 0 AS sides_equal,
       abs(p.closing_balance - e.closing_balance - p.net_profit_loss) <= 0.01 AS balance_ok
FROM periods AS p
LEFT JOIN periods AS e ON e.statement_id = p.statement_id AND e.period_pos = p.period_pos - 1
