SELECT * EXCLUDE (block),
       if(label IS NULL, 'Month_' || period_pos,
          regexp_replace(label, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+\z', '', 'g')) AS month,
       nullif(regexp_extract(block, '<DSPDRAMTA(?:/>|>([^<]*))', 1), '') AS debit_amount,
       nullif(regexp_extract(block, '<DSPCRAMTA(?:/>|>([^<]*))', 1), '') AS credit_amount,
       nullif(regexp_extract(block, '<DSPCLAMTA(?:/>|>([^<]*))', 1), '') AS closing_balance
FROM (
    SELECT statement_id, entity_id, account_code, start_year, n::INT AS period_pos,
           nullif(replace(labels[n], chr(13), ''), '') AS label,
           replace(blocks[n], chr(13), '') AS block
    FROM (
        SELECT *, unnest(generate_series(1, least(len(labels), len(blocks)))) AS n
        FROM $statement_documents
    )
)
