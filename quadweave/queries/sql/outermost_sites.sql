-- with: quads, as_stored, projection, equipment
inside(s, site_id, dst, outermost_id) AS (
    SELECT s, vertex_id, s, vertex_id FROM members WHERE label = 'site'
    UNION
    SELECT i.s, site_id, h.dst, h.dst_id FROM inside i JOIN hops h ON h.s = i.dst
    WHERE h.label = 'within'
)
SELECT site_id, outermost_id FROM inside
WHERE dst NOT IN (SELECT s FROM hops WHERE label = 'within')
