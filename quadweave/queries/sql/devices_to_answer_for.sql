-- with: quads, as_stored, projection, equipment
devices AS (
    SELECT s, s IN (
        SELECT s FROM cells WHERE key = 'active' AND datatype = 'xsd:boolean'
            AND text IN ('true', '1')
    ) AS is_active
    FROM members
    WHERE label = 'device'
),
answering AS (
    SELECT src_id AS vertex_id FROM hops
    WHERE label = 'owns' AND dst IN (SELECT s FROM devices WHERE is_active)
    UNION ALL
    SELECT dst_id FROM hops
    WHERE label = 'hosted_at' AND s IN (SELECT s FROM devices WHERE NOT is_active)
)
SELECT vertex_id, count(*) AS devices FROM answering GROUP BY vertex_id
