-- with: quads, as_stored, projection
SELECT value AS region, count(DISTINCT s) AS members
FROM props
WHERE in_main AND p = 'graph:vertexProperty:region'
GROUP BY value
