-- with: table_names, encoded, table_graph
SELECT
    a.label AS src_label, edge_label, b.label AS dst_label, count(*) AS edges,
    count(DISTINCT dst) AS targets, count(weight) AS weighted, sum(weight) AS weight_sum,
    min(weight) AS weight_min, max(weight) AS weight_max, avg(weight) AS weight_mean
FROM arcs JOIN node_labels a ON a.vertex_id = src JOIN node_labels b ON b.vertex_id = dst
GROUP BY ALL
