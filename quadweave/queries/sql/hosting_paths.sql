-- with: quads, as_stored, projection, equipment
SELECT account_id, device_id, site_id, count(*) AS walks
FROM hosted
WHERE account NOT IN (device, site) AND device <> site
GROUP BY ALL
