-- with: table_names, encoded, table_graph
tested AS (
    SELECT vertex_id, unnest([
        if(prop_key = 'name' AND value_text LIKE 'lib%', 'starts', NULL),
        if(prop_key = 'name' AND value_text LIKE '%-core', 'ends', NULL),
        if(prop_key = 'description', if(value_text LIKE '%stream%', 'contains', 'lacks'), NULL)
    ]) AS test_name
    FROM packages JOIN facts USING (vertex_id)
    WHERE type_name = 'string'
)
SELECT *, count(*) AS matches FROM tested WHERE test_name IS NOT NULL GROUP BY ALL
