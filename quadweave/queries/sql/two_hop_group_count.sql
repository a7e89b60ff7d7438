-- with: quads, as_stored, projection
regions AS (
    SELECT s, min(text) AS region
    FROM props
    WHERE in_main AND p = 'graph:vertexProperty:region' AND value ^@ '"'
    GROUP BY s
),
hops AS MATERIALIZED (
    SELECT e.s, e.p, e.dst FROM edges e JOIN labelled v ON v.s = e.dst WHERE e.in_main AND v.in_main
)
SELECT
    home.region AS account_region, host.region AS site_region, count(*) AS walks,
    count(DISTINCT a.s) AS accounts
FROM labelled a
JOIN hops owns ON owns.s = a.s AND owns.p = 'graph:edgeLabel:owns'
JOIN hops hosted ON hosted.s = owns.dst AND hosted.p = 'graph:edgeLabel:hosted_at'
LEFT JOIN regions home ON home.s = a.s
LEFT JOIN regions host ON host.s = hosted.dst
WHERE a.in_main AND a.class = '<graph:vertexLabel:account>'
GROUP BY ALL
