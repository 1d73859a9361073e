SELECT entity_id, root AS root_entity_id, if(root IS NULL, NULL, chain - 1)::INT AS depth,
       CASE WHEN root IS NULL THEN 'ring' WHEN ends_in_null THEN 'ok' ELSE 'missing_parent' END
           AS status,
       if(root IS NULL, NULL, count(*) OVER (PARTITION BY root)) AS group_size
FROM (
    SELECT o.entity_id, count(*) AS chain, bool_or(next_id IS NULL) AS ends_in_null,
           max(owner_id) FILTER (parent.entity_id IS NULL) AS root
    FROM $owners AS o LEFT JOIN entities AS parent ON parent.entity_id = next_id
    GROUP BY ALL
)
