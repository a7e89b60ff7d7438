-- with: quads, as_stored, projection, equipment
SELECT vertex_id, count(*) AS visits
FROM (SELECT unnest([account_id, device_id, site_id]) AS vertex_id FROM hosted)
GROUP BY vertex_id
