-- with: quads, as_stored, projection, equipment
memory AS (
    SELECT s, CASE datatype
        WHEN 'xsd:int' THEN try_cast(text AS INT)
        WHEN 'xsd:long' THEN try_cast(text AS BIGINT)
    END AS size
    FROM cells
    WHERE key = 'memory' AND regexp_full_match(text, '[+-]?\d+') AND size IS NOT NULL
),
retired AS (SELECT s FROM members WHERE label = 'retired'),
spares AS (SELECT DISTINCT size AS spare FROM memory SEMI JOIN retired USING (s)),
models AS (
    SELECT s, min(text) AS model FROM props
    WHERE in_main AND p = 'graph:vertexProperty:model' AND value ^@ '"'
    GROUP BY s
)
SELECT
    model,
    count(DISTINCT s) AS vertices,
    count(size) AS sizes,
    count(spare) AS covered,
    max(size) AS largest,
    sum(size)::VARCHAR AS total,
    sum(spare)::VARCHAR AS covered_total
FROM (SELECT s FROM vertices ANTI JOIN retired USING (s) WHERE in_main)
LEFT JOIN models USING (s)
LEFT JOIN memory USING (s)
LEFT JOIN spares ON spare = size
GROUP BY model
