-- with: quads, as_stored, projection, equipment
SELECT vertex_id FROM members
WHERE label = 'device' AND s NOT IN (SELECT s FROM hops WHERE label = 'hosted_at')
