-- with: quads, as_stored, projection, equipment
capable AS (
    SELECT s FROM cells
    WHERE key = 'cores' AND 2 <= CASE
        WHEN datatype = 'xsd:int' AND regexp_full_match(text, '[+-]?\d+') THEN try_cast(text AS INT)
        WHEN datatype = 'xsd:long' AND regexp_full_match(text, '[+-]?\d+')
            THEN try_cast(text AS BIGINT)
        WHEN datatype IN ('xsd:double', 'xsd:float', 'xsd:decimal')
            AND regexp_full_match(text, '[0-9eE.+-]+|-?INF') THEN try_cast(text AS DOUBLE)
    END
),
regions AS (SELECT s AS dst, min(text) AS region FROM cells WHERE key = 'region' GROUP BY s)
SELECT region AS site_region, count(*) AS devices
FROM hops LEFT JOIN regions USING (dst)
WHERE label = 'hosted_at' AND s IN (SELECT device FROM hosted) AND s IN (FROM capable)
GROUP BY region
