-- with: quads, as_stored, projection, judged_calls, encoded, calls
latest AS (
    SELECT
        g, prop_key, op, value,
        if(g = 'http://graphs.example/catalog', prop_key, 'graph:metaProperty:' || key_form) AS p
    FROM calls
    WHERE op IN ('set_variable', 'remove_variable')
    QUALIFY seq = max(seq) OVER (PARTITION BY g, prop_key)
),
outcome AS (
    SELECT g, prop_key AS variable_key, value FROM latest WHERE op = 'set_variable'
    UNION ALL
    SELECT g, name, o FROM variables ANTI JOIN latest USING (g, p) WHERE g IN (SELECT g FROM latest)
)
SELECT *, g NOT IN (SELECT g FROM holders) AS created
FROM outcome
WHERE g NOT IN (SELECT g FROM holders GROUP BY g HAVING count(*) > 1)
