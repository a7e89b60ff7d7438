-- with: table_names, encoded, table_graph
SELECT
    coalesce(t.dst, e.dst) AS end_id,
    count(*) FILTER (e.edge_label = 'stars') AS via_stars,
    count(*) FILTER (e.edge_label = 'maintains') AS via_maintains,
    count(DISTINCT e.src) AS people
FROM arcs e LEFT JOIN (FROM arcs WHERE edge_label = 'tagged') t ON t.src = e.dst
WHERE e.edge_label IN ('stars', 'maintains') AND e.src IN (FROM people)
GROUP BY end_id
