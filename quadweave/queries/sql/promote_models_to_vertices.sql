-- with: quads, as_stored, projection, equipment
models AS (
    SELECT DISTINCT s, text AS name
    FROM cells
    WHERE key = 'model' AND ':' IN datatype AND s IN (SELECT s FROM members WHERE label = 'device')
),
deployed AS (
    SELECT name, dst AS site, count(DISTINCT s) AS weight
    FROM models JOIN hops USING (s)
    WHERE label = 'hosted_at'
    GROUP BY ALL
)
SELECT
    '<graph:vertexId:model%2F'
    || replace(replace(replace(url_encode(name), '%20', '+'), '%2A', '*'), '~', '%7E')
    || '>' AS model,
    site, name, devices, weight
FROM (SELECT name, count(*) AS devices FROM models GROUP BY name)
LEFT JOIN deployed USING (name)
