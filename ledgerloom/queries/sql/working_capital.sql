SELECT entity_id, year, month,
       sum(if(account_name = 'Accounts Receivable', debit, 0)) AS ar_balance,
       sum(if(account_name = 'Accounts Payable', credit, 0)) AS ap_balance,
       ar_balance - ap_balance AS net_working_capital
FROM journal_lines
GROUP BY entity_id, year, month
