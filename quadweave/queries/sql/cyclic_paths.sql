-- with: table_names, encoded, table_graph
depends AS (FROM links WHERE edge_label = 'depends_on'),
paths(path) AS (
    SELECT [vertex_id] FROM nodes
    UNION ALL
    SELECT list_append(path, dst)
    FROM paths JOIN depends ON src = path[-1]
    WHERE len(path) < 4 AND dst > path[1] AND NOT list_contains(path, dst)
)
SELECT path[1] AS v1, path[2] AS v2, path[3] AS v3, path[4] AS v4, len(path)::INT AS hops
FROM paths JOIN depends ON src = path[-1] AND dst = path[1]
