SELECT txn_id, entity_id, row_number() OVER (ORDER BY posted_at, txn_id) AS ledger_no,
       row_number() OVER (PARTITION BY entity_id ORDER BY posted_at, txn_id) AS entity_no,
       row_number() OVER (PARTITION BY entity_id, year, month ORDER BY posted_at, txn_id)
           AS period_line_no
FROM journal_lines
