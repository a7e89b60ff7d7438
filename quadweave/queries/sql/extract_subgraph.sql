-- with: table_names, encoded, table_graph
kept AS (FROM arcs WHERE edge_label IN ('depends_on', 'maintains', 'tagged')
    AND year(created_at) = 2025)
SELECT
    vertex_id,
    count(*) AS labels,
    (SELECT count(*) FROM facts f WHERE f.vertex_id = v.vertex_id) AS properties,
    (SELECT count(*) FROM kept WHERE src = vertex_id) AS out_edges,
    (SELECT count(*) FROM kept WHERE dst = vertex_id) AS in_edges
FROM node_labels v
WHERE vertex_id IN (SELECT unnest([src, dst]) FROM kept)
GROUP BY vertex_id
