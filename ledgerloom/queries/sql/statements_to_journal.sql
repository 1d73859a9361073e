SELECT entity_id, account_code, year, month, txn_type,
       last_day(make_date(year, month_no, 1)) AS txn_date, account_name,
       if(txn_type = 'Debit', total_debit, 0) AS debit,
       if(txn_type = 'Credit', total_credit, 0) AS credit, statement_id
FROM (SELECT *, unnest(['Debit', 'Credit']) AS txn_type FROM $newest_periods)
JOIN accounts USING (account_code)
WHERE debit + credit <> 0
