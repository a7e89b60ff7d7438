-- with: quads, as_stored, projection, equipment, numbers
SELECT vertex_id FROM members
WHERE label = 'device' AND s IN (SELECT s FROM numbers WHERE key = 'cores' AND number >= 16)
