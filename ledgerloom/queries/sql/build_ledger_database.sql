SELECT entity_id, year, month, line_no, txn_date, account_code, account_name, txn_type,
       debit, credit, description, voucher_type
FROM $attach_account_names
