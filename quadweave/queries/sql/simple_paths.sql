-- with: table_names, encoded, table_graph
paths(path, walks) AS (
    SELECT [vertex_id], 1::BIGINT FROM nodes
    UNION ALL
    SELECT list_append(path, dst), walks * parallel
    FROM paths JOIN links ON src = path[-1]
    WHERE edge_label = 'depends_on' AND len(path) <= 3 AND NOT list_contains(path, dst)
)
SELECT path[1] AS v0, path[2] AS v1, path[3] AS v2, path[4] AS v3, (len(path) - 1)::INT AS hops,
    walks
FROM paths
WHERE len(path) > 1
    AND path[-1] IN (SELECT vertex_id FROM facts WHERE prop_key = 'deprecated' AND is_true)
