SELECT DISTINCT sent.* EXCLUDE (txn_date, year, debit, credit), typed.* EXCLUDE (feed_id),
       CASE WHEN list_bool_or([
                regexp_matches(coalesce(field, ''), $blank_pattern)
                FOR field IN [txn_id::VARCHAR, sent.txn_date, month, sent.year, account_code,
                              account_name, txn_type, voucher_type]]) THEN 'missing_field'
            WHEN unreadable <> '' THEN 'bad_value'
            WHEN account_code NOT IN (SELECT account_code FROM accounts) THEN 'unknown_account'
       END AS reason
FROM journal_feed AS sent JOIN $standardize_fields AS typed USING (feed_id)
