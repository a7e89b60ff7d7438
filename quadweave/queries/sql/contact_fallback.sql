-- with: table_names, encoded, table_graph
emails AS (SELECT vertex_id, value_text AS email FROM facts WHERE prop_key = 'email'),
options AS (
    SELECT dst AS package_id, email, 'maintainer' AS branch, 1 AS choice
    FROM links JOIN emails ON vertex_id = src WHERE edge_label = 'maintains'
    UNION
    SELECT m.dst, email, 'org', 2
    FROM links m JOIN links o USING (src) JOIN emails ON vertex_id = o.dst
    WHERE m.edge_label = 'maintains' AND o.edge_label = 'member_of'
    UNION
    SELECT vertex_id, NULL, 'none', 3 FROM packages
)
SELECT package_id, email, branch
FROM options
WHERE package_id IN (FROM packages)
QUALIFY choice = min(choice) OVER (PARTITION BY package_id)
