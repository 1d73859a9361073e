WITH sent AS (
    SELECT DISTINCT feed_id, nullif(regexp_replace(
               COLUMNS(['txn_date', 'year', 'debit', 'credit']),
               '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+\z', '', 'g'), '')
    FROM journal_feed
), typed AS (
    SELECT feed_id,
           if(regexp_full_match(txn_date,
                                '\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4}|\d{8}|\d\d?-[A-Za-z]{3}-\d{4}'),
              try_strptime(txn_date, ['%Y-%m-%d', '%d/%m/%Y', '%Y%m%d', '%d-%b-%Y'])::DATE,
              NULL) AS txn_date,
           try_cast(regexp_extract(year, '^\d{4}\z') AS INT) AS year,
           try_cast(regexp_extract(regexp_replace(
               regexp_replace(COLUMNS(['debit', 'credit']), '[\x24,\s\v\x85\pZ]', '', 'g'),
               '^\(([\d.].*)\)\z', '-\1'), $number_pattern, 1) AS DECIMAL(18, 2))
    FROM sent
)
SELECT typed.*, concat_ws(',',
           if(sent.txn_date IS NOT NULL AND typed.txn_date IS NULL, 'txn_date', NULL),
           if(sent.year IS NOT NULL AND typed.year IS NULL, 'year', NULL),
           if(sent.debit IS NOT NULL AND typed.debit IS NULL, 'debit', NULL),
           if(sent.credit IS NOT NULL AND typed.credit IS NULL, 'credit', NULL)) AS unreadable
FROM typed JOIN sent USING (feed_id)
