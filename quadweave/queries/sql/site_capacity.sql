-- with: quads, as_stored, projection, equipment, numbers
placed AS (SELECT DISTINCT s, dst AS site FROM hops WHERE label = 'hosted_at'),
usable AS (
    FROM numbers
    WHERE isfinite(number) AND datatype IN ('xsd:int', 'xsd:long', 'xsd:double', 'xsd:float')
),
totals AS (
    SELECT
        site,
        count(DISTINCT s) AS devices,
        sum(number) FILTER (key = 'cores') AS cores_total,
        max(number) FILTER (key = 'cores') AS cores_max,
        first(s ORDER BY number DESC, s) FILTER (key = 'cores') AS biggest_device,
        sum(number) FILTER (key = 'load') / nullif(cores_total, 0) AS load_per_core
    FROM (SELECT DISTINCT s AS site FROM members WHERE label = 'site')
    LEFT JOIN placed USING (site)
    LEFT JOIN usable USING (s)
    GROUP BY site
)
SELECT site, row_number() OVER (ORDER BY cores_total DESC NULLS LAST, site) AS place, * EXCLUDE site
FROM totals
