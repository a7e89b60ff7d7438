-- with: quads, as_stored, projection, equipment
sides AS (
    SELECT s, dst AS peer, 'out' AS side FROM hops WHERE label = 'links_to'
    UNION ALL
    SELECT dst, s, 'in' FROM hops WHERE label = 'links_to'
)
SELECT vertex_id AS device_id, count(DISTINCT peer) AS peers
FROM members JOIN sides USING (s)
WHERE label = 'device'
GROUP BY s, vertex_id
HAVING count(DISTINCT side) = 2
