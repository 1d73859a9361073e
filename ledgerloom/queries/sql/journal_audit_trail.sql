WITH versions AS (
    SELECT *, row_number() OVER line AS version_no,
           max(coalesce(posted_at, sent_at)) OVER line AS valid_from
    FROM (FROM journal_lines UNION ALL BY NAME FROM $validated_feed WHERE reason IS NULL)
    WINDOW line AS (PARTITION BY txn_id ORDER BY feed_id NULLS FIRST)
)
SELECT now.txn_id, now.version_no::INTEGER AS version_no, now.feed_id, now.valid_from,
       later.valid_from AS valid_to, now.entity_id, now.year, now.month, now.account_code,
       now.debit, now.credit,
       if(now.version_no > 1, concat_ws(',',
           if(now.entity_id IS DISTINCT FROM was.entity_id, 'entity_id', NULL),
           if(now.txn_date IS DISTINCT FROM was.txn_date, 'txn_date', NULL),
           if(now.month IS DISTINCT FROM was.month, 'month', NULL),
           if(now.year IS DISTINCT FROM was.year, 'year', NULL),
           if(now.account_code IS DISTINCT FROM was.account_code, 'account_code', NULL),
           if(now.account_name IS DISTINCT FROM was.account_name, 'account_name', NULL),
           if(now.txn_type IS DISTINCT FROM was.txn_type, 'txn_type', NULL),
           if(now.debit IS DISTINCT FROM was.debit, 'debit', NULL),
           if(now.credit IS DISTINCT FROM was.credit, 'credit', NULL),
           if(now.description IS DISTINCT FROM was.description, 'description', NULL),
           if(now.voucher_type IS DISTINCT FROM was.voucher_type, 'voucher_type', NULL)
       ), NULL) AS changed_fields
FROM versions AS now
LEFT JOIN versions AS was ON was.txn_id = now.txn_id AND was.version_no = now.version_no - 1
LEFT JOIN versions AS later ON later.txn_id = now.txn_id AND later.version_no = now.version_no + 1
