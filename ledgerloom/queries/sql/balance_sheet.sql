SELECT entity_id, year, account_type, category, line.account_name,
       sum(debit) - sum(credit) AS net_balance,
       if(net_balance > 0, 'Debit Balance', 'Credit Balance') AS balance_nature
FROM journal_lines AS line JOIN accounts USING (account_code)
WHERE account_type IN ('Asset', 'Liability', 'Equity')
GROUP BY 1, 2, 3, 4, 5
