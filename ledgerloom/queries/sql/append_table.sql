SELECT * FROM journal_lines
UNION ALL
SELECT DISTINCT * EXCLUDE (feed_id)
FROM $conform_table
WHERE feed_id IN (SELECT feed_id FROM $load_journal_feed WHERE outcome = 'loaded')
