-- with: table_names, encoded, table_graph
stars AS (FROM links WHERE edge_label = 'stars' AND dst IN (FROM packages))
SELECT
    f.src AS person_id,
    (row_number() OVER (PARTITION BY f.src ORDER BY count(*) DESC, s.dst))::INT AS place,
    s.dst AS package_id,
    count(*) AS score
FROM links f
JOIN stars s ON s.src = f.dst
ANTI JOIN stars own ON own.src = f.src AND own.dst = s.dst
WHERE f.edge_label = 'follows' AND f.src IN (FROM people)
GROUP BY f.src, s.dst
QUALIFY place <= 5
