-- with: quads, as_stored, projection, equipment
SELECT account_id, site_id, count(*) AS weight
FROM hosted
GROUP BY account, site, account_id, site_id
