-- with: quads, as_stored, projection, equipment, request_texts, encoded, asked
peers AS (
    SELECT s AS near, dst AS peer, dst_id AS vertex_id FROM hops WHERE label = 'links_to'
    UNION ALL
    SELECT dst, s, src_id FROM hops WHERE label = 'links_to'
),
inactive AS (
    SELECT s FROM cells WHERE key = 'active' AND datatype = 'xsd:boolean' AND text IN ('false', '0')
)
SELECT vertex_id, count(*) AS links
FROM peers
WHERE near IN (SELECT vertex FROM asked)
    AND peer IN (SELECT s FROM members WHERE label = 'device')
    AND (peer IN (FROM inactive) OR peer NOT IN (SELECT dst FROM hops WHERE label = 'owns'))
GROUP BY vertex_id
