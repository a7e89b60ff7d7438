-- The calls on edge properties that find their edge.
writes AS (
    SELECT
        c.g, element_id AS s, '<graph:edgeProperty:' || key_form || '>' AS p, value AS o,
        [seq] AS moment,
        op ^@ 'set' AS is_set, '<graph:edgeProperty>' AS role
    FROM calls c SEMI JOIN (FROM edges WHERE in_main) e ON e.g = c.g AND e.id = c.element_id
    WHERE op IN ('set_edge_property', 'remove_edge_property')
)
