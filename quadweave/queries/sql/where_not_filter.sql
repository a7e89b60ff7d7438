-- with: table_names, encoded, table_graph
active AS (
    SELECT dst FROM links
    WHERE edge_label = 'maintains'
        AND src NOT IN (SELECT vertex_id FROM facts WHERE prop_key = 'suspended' AND is_true)
),
needed AS (
    SELECT
        dst AS package_id, count(*) AS dependents, dst NOT IN (FROM active) AS unmaintained,
        dst IN (SELECT vertex_id FROM facts WHERE prop_key = 'deprecated' AND is_true) AS deprecated
    FROM links
    WHERE edge_label = 'depends_on' AND src <> dst AND dst IN (FROM packages)
        AND dst NOT IN (SELECT vertex_id FROM node_labels WHERE label = 'archived')
    GROUP BY dst
)
SELECT * FROM needed WHERE unmaintained OR deprecated
