-- The calls on meta-properties that find their property.
writes AS (
    SELECT
        c.g, element_id AS s, '<graph:metaProperty:' || key_form || '>' AS p, c.value AS o,
        [seq] AS moment,
        op ^@ 'set' AS is_set, '<graph:metaProperty>' AS role
    FROM calls c SEMI JOIN (FROM props WHERE in_main) v ON v.g = c.g AND v.id = c.element_id
    WHERE op IN ('set_meta_property', 'remove_meta_property')
)
