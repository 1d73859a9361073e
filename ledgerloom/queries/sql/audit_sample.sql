SELECT *, ((cumulative_value * 100)::HUGEINT // 25000000
           - ((cumulative_value - line_value) * 100)::HUGEINT // 25000000)::BIGINT AS hits
FROM (
    SELECT txn_id, entity_id, abs(debit) + abs(credit) AS line_value,
           sum(line_value) OVER (ORDER BY entity_id, txn_id) AS cumulative_value
    FROM $filled_lines
)
WHERE hits > 0
