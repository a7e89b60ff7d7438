-- with: quads, as_stored, projection, equipment
SELECT
    vertex_id AS account_id,
    count(DISTINCT dst) AS owned,
    coalesce(string_agg(DISTINCT text, ',' ORDER BY text), '') AS models
FROM (FROM members WHERE label = 'account')
LEFT JOIN (SELECT s, dst FROM hops WHERE label = 'owns') USING (s)
LEFT JOIN (SELECT s AS dst, text FROM cells WHERE key = 'model') USING (dst)
GROUP BY s, vertex_id
