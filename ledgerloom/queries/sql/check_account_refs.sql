SELECT txn_id, entity_id, year, month, account_code, account_name, debit, credit
FROM journal_lines
WHERE account_code NOT IN (SELECT account_code FROM accounts)
