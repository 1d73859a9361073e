SELECT entity_id, column_name, count(*) AS total_rows, count(*) - count(text) AS null_rows,
       count(*) FILTER (regexp_matches(text, $blank_pattern)) AS blank_rows
FROM (SELECT DISTINCT * REPLACE (txn_id::VARCHAR AS txn_id) FROM journal_feed)
UNPIVOT INCLUDE NULLS (text FOR column_name IN (
    txn_id, txn_date, month, year, account_code, account_name, txn_type, voucher_type))
GROUP BY ALL
