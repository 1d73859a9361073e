SELECT entity_id, year, month,
       sum(if(account_name = 'Salaries & Wages', debit, 0)) AS salaries,
       sum(if(account_name = 'Cost of Goods Sold', debit, 0)) AS cogs,
       sum(if(account_name = 'Marketing & Advertising', debit, 0)) AS marketing,
       sum(if(account_name = 'Rent & Utilities', debit, 0)) AS rent,
       sum(if(account_name = 'Interest Expense', debit, 0)) AS interest,
       sum(if(account_name = 'Depreciation', debit, 0)) AS depreciation
FROM journal_lines
WHERE txn_type = 'Debit'
GROUP BY ALL
