-- with: table_names, encoded, table_graph
SELECT f.src AS fan, f.dst AS maintainer, a.dst AS org, m.dst AS package
FROM links f
JOIN links a ON a.edge_label = 'member_of' AND a.src = f.src
JOIN links b ON b.edge_label = 'member_of' AND b.src = f.dst AND b.dst = a.dst
JOIN links m ON m.edge_label = 'maintains' AND m.src = f.dst
JOIN links s ON s.edge_label = 'stars' AND s.src = f.src AND s.dst = m.dst
WHERE f.edge_label = 'follows' AND f.src <> f.dst
