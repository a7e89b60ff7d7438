-- What the graph tables give to encode.
plain_names AS (
    SELECT unnest([vertex_id, coalesce(vertex_label, 'vertex')]) AS name FROM graph_vertices
    UNION SELECT edge_label FROM graph_edges
    UNION SELECT unnest(list_concat([prop_key], [x.prop_key FOR x IN meta])) FROM graph_properties
),
plain_values AS (
    SELECT prop_key, value_type, value_text FROM graph_properties
    UNION ALL
    SELECT unnest(meta, recursive := true) FROM graph_properties
)
