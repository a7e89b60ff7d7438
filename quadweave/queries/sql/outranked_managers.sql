-- with: table_names, encoded, table_graph
points AS (SELECT vertex_id, min(number) AS karma FROM facts WHERE prop_key = 'karma' GROUP BY ALL)
SELECT src AS person, dst AS manager, own.karma, theirs.karma AS manager_karma
FROM links
JOIN points own ON own.vertex_id = src
JOIN points theirs ON theirs.vertex_id = dst
WHERE edge_label = 'reports_to' AND src IN (FROM people) AND theirs.karma < own.karma
