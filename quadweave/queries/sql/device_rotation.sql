-- with: quads, as_stored, projection, equipment, numbers
ranked AS (
    SELECT
        dst_id AS site_id,
        src_id AS device_id,
        row_number() OVER (PARTITION BY dst ORDER BY min(number) DESC, s) AS place,
        count(*) OVER (PARTITION BY dst) AS devices
    FROM hops JOIN (FROM numbers WHERE key = 'cores' AND isfinite(number)) USING (s)
    WHERE label = 'hosted_at' AND dst IN (SELECT s FROM members WHERE label = 'site')
    GROUP BY dst, dst_id, s, src_id
)
SELECT site_id, if(place = devices, 'replace', 'standby') AS duty, device_id
FROM ranked
WHERE place > 1 AND place IN (2, 3, devices)
