SELECT txn_id, entity_id, txn_date, month, year, account_code, debit, credit,
       CASE WHEN feed_id IS NULL THEN 'kept'
            WHEN txn_id IN (SELECT txn_id FROM journal_lines) THEN 'updated'
            ELSE 'inserted' END AS change_kind
FROM (FROM journal_lines UNION ALL BY NAME FROM $validated_feed WHERE reason IS NULL)
QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY feed_id DESC NULLS LAST) = 1
