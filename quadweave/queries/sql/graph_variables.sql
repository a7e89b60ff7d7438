-- with: quads, as_stored, projection
judged AS (
    SELECT g, name, min(o) AS o,
        count(DISTINCT o) = 1 AND (SELECT count(*) FROM holders h WHERE h.g = v.g) = 1 AS is_ok
    FROM variables v
    GROUP BY g, name
)
SELECT
    nullif(g, '') AS g, name AS variable_key, if(is_ok, 'ok', 'ambiguous') AS status,
    if(is_ok, o, NULL) AS value
FROM judged
