SELECT txn_id, account_code, line.account_name AS entered_name, chart.account_name,
       CASE line.account_name = chart.account_name
           WHEN true THEN 'same' WHEN false THEN 'repaired' ELSE 'unknown_code' END AS name_status
FROM journal_lines AS line LEFT JOIN accounts AS chart USING (account_code)
