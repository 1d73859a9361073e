SELECT txn_id, entity_id, account_code, txn_date, debit - credit AS amount,
       sum(amount) OVER (PARTITION BY entity_id, account_code ORDER BY txn_date, txn_id)
           AS running_balance
FROM $filled_lines
