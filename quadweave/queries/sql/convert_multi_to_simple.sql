-- with: quads, as_stored, projection
SELECT
    '<<' || e.s || ' ' || e.predicate || ' ' || e.dst || '>>' AS edge_id,
    count(DISTINCT e.id) AS merged_edges,
    count(DISTINCT a.p) AS properties
FROM edges e LEFT JOIN edge_props a ON a.g = e.g AND a.s = e.id
WHERE e.in_main
GROUP BY edge_id
