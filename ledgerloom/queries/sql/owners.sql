-- Every entity paired with itself and with each entity that it reaches by following parents.
WITH RECURSIVE reach AS (
    SELECT entity_id, entity_id AS owner_id, parent_entity_id AS next_id FROM entities
    UNION
    SELECT reach.entity_id, e.entity_id, e.parent_entity_id
    FROM reach JOIN entities AS e ON e.entity_id = next_id
)
FROM reach
