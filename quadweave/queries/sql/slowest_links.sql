-- with: quads, as_stored, projection, equipment
SELECT id AS edge_id, src_id, dst_id, latency
FROM hops JOIN latencies USING (id)
WHERE label = 'links_to'
ORDER BY latency DESC, id, dst
LIMIT 100
