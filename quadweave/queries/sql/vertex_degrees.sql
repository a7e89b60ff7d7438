-- with: table_names, encoded, table_graph
SELECT
    vertex_id, edge_label, count(*) FILTER (side = 'out') AS out_degree,
    count(*) FILTER (side = 'in') AS in_degree, count(side) AS both_degree,
    count(DISTINCT other) AS neighbours
FROM nodes LEFT JOIN (
    SELECT src AS vertex_id, edge_label, dst AS other, 'out' AS side FROM arcs
    UNION ALL
    SELECT dst, edge_label, src, 'in' FROM arcs
) USING (vertex_id)
GROUP BY ALL
