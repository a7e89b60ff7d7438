-- with: table_names, encoded, table_graph
follows AS (FROM links WHERE edge_label = 'follows')
SELECT
    a.src AS vertex_id,
    coalesce(sum(a.parallel * b.parallel), 0)::BIGINT AS walks,
    count(DISTINCT b.dst) FILTER (b.dst <> a.src) AS reached,
    count(DISTINCT b.dst) FILTER (b.dst <> a.src AND direct.src IS NULL) AS newly_reached
FROM follows a
LEFT JOIN follows b ON b.src = a.dst
LEFT JOIN follows direct ON direct.src = a.src AND direct.dst = b.dst
GROUP BY a.src
