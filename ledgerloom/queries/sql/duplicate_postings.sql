SELECT txn_id, min(txn_id) OVER same AS original_txn_id, entity_id, count(*) OVER same AS copies,
       debit, credit
FROM $filled_lines
WINDOW same AS (
    PARTITION BY entity_id, txn_date, account_code, txn_type, voucher_type, debit, credit,
                 lower(trim(coalesce(description, ''), ' ')))
QUALIFY txn_id > original_txn_id
