-- with: table_names, encoded, table_graph
bounds AS (
    SELECT *, if(
        last_pair.value_type = 'int' AND regexp_full_match(last_pair.value_text, '[+-]?\d+'),
        try_cast(last_pair.value_text AS INT),
        NULL
    ) AS bound
    FROM meta_facts JOIN people USING (vertex_id)
    WHERE prop_key = 'city'
),
holding AS (
    SELECT year::INT AS year, value_text AS city, vertex_id
    FROM (SELECT *, unnest(range(2015, 2026)) AS year FROM bounds)
    GROUP BY year, vertex_id, value_text, term, entry
    HAVING bool_or(meta_key = 'from' AND bound <= year)
        AND bool_and(meta_key <> 'to' OR (bound > year) IS TRUE)
)
SELECT year, city, count(DISTINCT vertex_id) AS people FROM holding GROUP BY ALL
