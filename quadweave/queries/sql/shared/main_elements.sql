-- All elements of the main graph as one list, in which a property names its owner by id.
main_elements AS (
    SELECT 'vertex' AS kind, vertex_id AS element_id, NULL AS owner_id, label AS name, NULL AS value
    FROM labelled WHERE in_main
    UNION ALL SELECT 'edge', id, src_id, name, dst_id FROM edges WHERE in_main
    UNION ALL SELECT 'vertex_property', id, vertex_id, name, value FROM props WHERE in_main
    UNION ALL SELECT 'edge_property', NULL, s, name, o FROM edge_props WHERE in_main
    UNION ALL SELECT 'meta_property', NULL, s, name, o FROM meta_props WHERE in_main
    UNION ALL SELECT 'variable', NULL, NULL, name, o FROM variables WHERE in_main
)
