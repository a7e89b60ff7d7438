-- with: table_names, encoded, table_graph
follows AS (
    FROM links WHERE edge_label = 'follows' AND src <> dst AND src IN (FROM people)
        AND dst IN (FROM people)
),
near AS MATERIALIZED (SELECT src, dst FROM follows UNION SELECT dst, src FROM follows),
counted AS (
    SELECT
        vertex_id,
        (SELECT count(*) FROM near WHERE src = vertex_id) AS neighbours,
        coalesce(closed.n, 0) AS triangles
    FROM people LEFT JOIN (
        SELECT a.src AS vertex_id, count(*) AS n
        FROM near a JOIN near b ON b.src = a.src AND a.dst < b.dst
        JOIN near c ON c.src = a.dst AND c.dst = b.dst
        GROUP BY a.src
    ) closed USING (vertex_id)
)
SELECT *, if(neighbours < 2, 0, triangles / (neighbours * (neighbours - 1) / 2)) AS clustering
FROM counted
