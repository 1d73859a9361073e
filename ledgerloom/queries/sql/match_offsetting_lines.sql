WITH queued AS (
    SELECT *, debit - credit AS net, row_number() OVER (
               PARTITION BY entity_id, account_code, net ORDER BY txn_date, txn_id) AS turn
    FROM $filled_lines
)
SELECT d.txn_id AS debit_txn_id, c.txn_id AS credit_txn_id, entity_id, account_code,
       d.net AS amount, (c.txn_date - d.txn_date)::INT AS days_apart
FROM queued AS d JOIN queued AS c USING (entity_id, account_code, turn)
WHERE d.net > 0 AND c.net = -d.net
