SELECT txn_id, entity_id, year, txn_date, month, account_name, txn_type, debit, credit,
       round(((debits * 1000)::HUGEINT // nullif(debit_lines, 0)) * 0.001, 2) AS avg_debit,
       round(((credits * 1000)::HUGEINT // nullif(credit_lines, 0)) * 0.001, 2) AS avg_credit,
       if(debit * debit_lines > 2 * debits, 'HIGH DEBIT ANOMALY', 'HIGH CREDIT ANOMALY')
           AS anomaly_flag
FROM (
    SELECT *, sum(debit) FILTER (debit > 0) OVER peers AS debits,
           count(*) FILTER (debit > 0) OVER peers AS debit_lines,
           sum(credit) FILTER (credit > 0) OVER peers AS credits,
           count(*) FILTER (credit > 0) OVER peers AS credit_lines
    FROM journal_lines
    WINDOW peers AS (PARTITION BY entity_id, year, account_name, txn_type)
)
WHERE debit * debit_lines > 2 * debits OR credit * credit_lines > 2 * credits
