-- with: quads, as_stored, projection, equipment
SELECT model, avg(latency) AS mean_latency
FROM hops
LEFT JOIN (SELECT s, min(text) AS model FROM cells WHERE key = 'model' GROUP BY s) USING (s)
LEFT JOIN (SELECT id, min(latency) AS latency FROM latencies GROUP BY id) USING (id)
WHERE label = 'links_to'
GROUP BY model
