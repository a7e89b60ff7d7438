-- with: quads, as_stored, projection, equipment
ends AS (
    SELECT unnest([src_id, dst_id]) AS vertex_id FROM hops
    WHERE label = 'links_to' AND id IN (SELECT id FROM latencies WHERE latency > 50)
)
SELECT vertex_id, count(*) AS ends FROM ends GROUP BY vertex_id
