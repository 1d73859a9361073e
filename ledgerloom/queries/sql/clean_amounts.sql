SELECT feed_id, coalesce(d, 0) AS debit, coalesce(c, 0) AS credit,
       d IS NULL AND NOT regexp_matches(coalesce(sent.debit, ''), $blank_pattern) AS debit_lost,
       c IS NULL AND NOT regexp_matches(coalesce(sent.credit, ''), $blank_pattern) AS credit_lost
FROM (
    SELECT *, try_cast(regexp_extract(debit, $number_pattern, 1) AS DECIMAL(18, 2)) AS d,
           try_cast(regexp_extract(credit, $number_pattern, 1) AS DECIMAL(18, 2)) AS c
    FROM journal_feed
) AS sent
