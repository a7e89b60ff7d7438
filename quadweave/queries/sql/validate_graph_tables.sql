-- with: table_names, encoded, table_graph
found AS (
    SELECT 'graph_vertices' AS table_name, vertex_id AS row_key, CASE
        WHEN vertex_label[1] IN ('', '~') THEN 'bad_label'
        WHEN count(*) OVER (PARTITION BY vertex_id, coalesce(vertex_label, 'vertex')) > 1
            THEN 'duplicate_vertex'
    END AS problem
    FROM graph_vertices
    UNION ALL
    SELECT 'graph_edges', edge_id::VARCHAR, unnest([
        if(coalesce(edge_label, '')[1] IN ('', '~'), 'bad_label', NULL),
        if(src IN (FROM nodes), NULL, 'dangling_source'),
        if(dst IN (FROM nodes), NULL, 'dangling_target')
    ])
    FROM graph_edges
    UNION ALL
    SELECT 'graph_properties', prop_id::VARCHAR, unnest([
        if(vertex_id IN (FROM nodes), NULL, 'unknown_vertex'),
        if(coalesce(prop_key, '')[1] IN ('', '~'), 'bad_key', NULL),
        if(value_text IS NULL, 'null_value', NULL),
        if(
            list_bool_or([coalesce(x.prop_key, '')[1] IN ('', '~')
                OR x.value_text IS NULL FOR x IN meta]),
            'bad_meta',
            NULL
        )
    ])
    FROM graph_properties
)
SELECT *, count(*) AS n FROM found WHERE problem IS NOT NULL GROUP BY ALL
