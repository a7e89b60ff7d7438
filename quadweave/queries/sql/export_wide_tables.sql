-- with: quads, as_stored, projection
cells AS (
    SELECT s, p[22:] AS key, text, datatype, regexp_full_match(text, '[+-]?[0-9]+') AS is_whole
    FROM props
    WHERE in_main AND p ^@ 'graph:vertexProperty:' AND value ^@ '"'
)
SELECT
    label,
    s AS resource,
    vertex_id,
    min(text) FILTER (key = 'name') AS name,
    min(text) FILTER (key = 'model') AS model,
    min(text) FILTER (key = 'region') AS region,
    min(try_cast(text AS INT)) FILTER (key = 'cores' AND datatype = 'xsd:int' AND is_whole)
        AS cores,
    min(try_cast(text AS BIGINT)) FILTER (key = 'memory' AND datatype = 'xsd:long' AND is_whole)
        AS memory,
    min(try_cast(text AS DOUBLE)) FILTER (
        key = 'load' AND datatype = 'xsd:double'
        AND regexp_full_match(text, '[0-9eE.+-]+') AND isfinite(try_cast(text AS DOUBLE))
    ) AS load,
    min(text IN ('true', '1')) FILTER (
        key = 'active' AND datatype = 'xsd:boolean' AND text IN ('true', 'false', '1', '0')
    ) AS active,
    min(try_cast(text AS DATE)) FILTER (
        key = 'installed' AND datatype = 'xsd:date' AND regexp_full_match(text, '\d{4}-\d\d-\d\d')
    ) AS installed,
    string_agg(DISTINCT text, ',' ORDER BY text) FILTER (key = 'tag') AS tags
FROM labelled LEFT JOIN cells USING (s)
WHERE in_main
    AND class IN ('<graph:vertexLabel:device>', '<graph:vertexLabel:site>',
        '<graph:vertexLabel:account>')
GROUP BY label, s, vertex_id
