-- with: table_names, encoded, table_graph
candidates AS (
    SELECT dst AS topic_id, src AS package_id,
        (SELECT count(*) FROM links s WHERE s.edge_label = 'stars' AND s.dst = t.src) AS stargazers
    FROM links t
    WHERE edge_label = 'tagged' AND src IN (FROM packages)
        AND dst IN (SELECT vertex_id FROM node_labels WHERE label = 'topic')
)
SELECT
    topic_id, (row_number() OVER (PARTITION BY topic_id ORDER BY stargazers DESC, package_id))::INT
        AS place,
    package_id, stargazers
FROM candidates
QUALIFY place <= 3
