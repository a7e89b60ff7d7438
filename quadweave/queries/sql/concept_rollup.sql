-- with: quads, as_stored, projection
broader AS (SELECT s, o FROM edges WHERE in_catalog AND p = 'http://vocab.example/lib#broader'),
below(top, s, hops) USING KEY (top, s) AS (
    SELECT s, s, 0 FROM labelled WHERE in_catalog AND label = 'http://vocab.example/lib#Concept'
    UNION ALL
    SELECT DISTINCT b.top, e.s, b.hops + 1
    FROM below b JOIN broader e ON e.o = b.s
    WHERE NOT EXISTS (FROM recurring.below seen WHERE seen.top = b.top AND seen.s = e.s)
)
SELECT
    top AS concept, count(DISTINCT b.s) - 1 AS descendants, max(hops) AS depth,
    count(DISTINCT e.s) AS works
FROM below b
LEFT JOIN (FROM edges WHERE in_catalog AND p = 'http://vocab.example/lib#subject') e ON e.o = b.s
GROUP BY top
