SELECT statement_id, entity_id,
       CASE WHEN missing THEN 'missing' WHEN labels IS NULL THEN 'malformed'
            WHEN len(labels) = 0 OR len(blocks) = 0 THEN 'empty'
            WHEN len(labels) <> len(blocks) THEN 'uneven' ELSE 'ok' END AS status,
       len(labels)::INT AS label_count, len(blocks)::INT AS block_count,
       least(label_count, block_count) AS period_rows
FROM $statement_documents
