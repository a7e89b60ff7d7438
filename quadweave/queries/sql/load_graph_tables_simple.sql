-- with: table_names, encoded, table_graph
SELECT
    '<<' || a.vertex || ' <graph:edgeLabel:' || l.form || '> ' || b.vertex || '>>' AS triple_id,
    arg_max(weight, edge_id) AS weight,
    arg_max(created_at, edge_id) AS created_at,
    arg_max(channel, edge_id) AS channel
FROM arcs
JOIN encoded a ON a.name = src
JOIN encoded l ON l.name = edge_label
JOIN encoded b ON b.name = dst
GROUP BY triple_id
