-- with: quads, as_stored, projection, equipment, numbers
ranked AS (
    SELECT
        site,
        sum(number) AS own,
        row_number() OVER (PARTITION BY site ORDER BY min(number) DESC NULLS LAST, s) AS place
    FROM (SELECT DISTINCT s, dst AS site FROM hops WHERE label = 'hosted_at')
    JOIN numbers USING (s)
    WHERE key = 'cores'
    GROUP BY site, s
)
SELECT site_id, sum(own) FILTER (place <= 3) AS cores, cores / nullif(sum(own), 0) AS share
FROM (SELECT DISTINCT s AS site, vertex_id AS site_id FROM members WHERE label = 'site')
LEFT JOIN ranked USING (site)
GROUP BY site, site_id
