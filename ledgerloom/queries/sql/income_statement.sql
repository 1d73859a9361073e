SELECT entity_id, year, month, sum(if(account_type = 'Income', credit - debit, 0)) AS revenue,
       sum(if(account_type = 'Expense' AND account_code = '5001', debit - credit, 0)) AS cogs,
       sum(if(account_type = 'Expense', debit - credit, 0)) AS expenses,
       revenue - cogs AS gross_profit, sum(credit - debit) AS net_profit,
       round(((net_profit * 10000000)::HUGEINT // nullif(revenue * 100, 0)::HUGEINT) * 0.001, 2)
           AS net_margin_pct
FROM $filled_lines JOIN accounts USING (account_code)
WHERE account_type IN ('Income', 'Expense')
GROUP BY entity_id, year, month
