WITH taken AS (
    SELECT entity_id, year, account_code, accounts.account_name, credit - debit AS gain
    FROM $filled_lines JOIN accounts USING (account_code)
    WHERE account_type IN ('Income', 'Expense') AND account_code <> '3002'
)
SELECT entity_id, year, account_code, account_name, make_date(year, 12, 31) AS txn_date,
       greatest(sum(gain), 0) AS debit, greatest(-sum(gain), 0) AS credit
FROM (FROM taken UNION ALL SELECT entity_id, year, '3002', 'Retained Earnings', -gain FROM taken)
GROUP BY entity_id, year, account_code, account_name
HAVING sum(gain) <> 0
