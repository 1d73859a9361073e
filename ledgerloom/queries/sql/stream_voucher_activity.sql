SELECT txn_date - back::INT AS window_start, voucher_type, count(*) AS transaction_count,
       sum(debit) AS total_debit, sum(credit) AS total_credit
FROM (SELECT *, unnest(range(7)) AS back FROM $filled_lines)
GROUP BY ALL
