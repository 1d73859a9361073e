SELECT feed_id, txn_id, outcome,
       if(outcome = 'loaded', txn_date, NULL) AS txn_date,
       if(outcome = 'loaded', year, NULL) AS year,
       if(outcome = 'loaded', debit, NULL) AS debit, if(outcome = 'loaded', credit, NULL) AS credit
FROM (
    SELECT *, coalesce(reason, if(
               txn_id IN (SELECT txn_id FROM journal_lines)
                   OR feed_id > min(feed_id) FILTER (reason IS NULL) OVER (PARTITION BY txn_id),
               'duplicate_key', 'loaded')) AS outcome
    FROM $validated_feed
)
