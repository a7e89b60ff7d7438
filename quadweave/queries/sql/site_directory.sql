-- with: quads, as_stored, projection, equipment
sites AS (
    SELECT s, vertex_id, min(label) AS first_label FROM members
    GROUP BY s, vertex_id
    HAVING bool_or(label = 'site')
)
SELECT
    vertex_id AS site_id,
    first_label AS label,
    string_agg(text, ',' ORDER BY text) FILTER (key = 'name') AS names,
    string_agg(text, ',' ORDER BY text) FILTER (key = 'region') AS regions
FROM sites LEFT JOIN cells USING (s)
GROUP BY s, vertex_id, first_label
