SELECT *, sum((line_count - expected_count) ** 2 / expected_count) OVER (PARTITION BY entity_id)
              AS chi_square
FROM (
    SELECT entity_id, digit::INT AS digit,
           count(*) FILTER (starts_with(ltrim(worth::VARCHAR, '0.'), digit::VARCHAR)) AS line_count,
           count(*) * log10(1 + 1 / digit) AS expected_count
    FROM (
        SELECT entity_id, if(debit > 0, debit, credit) AS worth, unnest(range(1, 10)) AS digit
        FROM journal_lines
        WHERE worth > 0
    )
    GROUP BY entity_id, digit
)
