-- with: quads, as_stored, projection, equipment
inside(s, site_id, dst, enclosing_id) AS (
    SELECT s, src_id, dst, dst_id FROM hops
    WHERE label = 'within' AND s IN (SELECT s FROM members WHERE label = 'site')
    UNION
    SELECT i.s, site_id, h.dst, h.dst_id FROM inside i JOIN hops h ON h.s = i.dst
    WHERE h.label = 'within'
)
SELECT site_id, enclosing_id FROM inside
