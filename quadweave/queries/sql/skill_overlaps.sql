-- with: table_names, encoded, table_graph
skills AS (SELECT DISTINCT vertex_id, value_text AS skill FROM facts WHERE prop_key = 'skill')
SELECT
    src AS person,
    dst AS manager,
    coalesce(string_agg(theirs.skill, ',' ORDER BY theirs.skill), '') AS shared,
    coalesce(string_agg(own.skill, ',' ORDER BY own.skill) FILTER (theirs.skill IS NULL), '')
        AS uncovered
FROM links
LEFT JOIN skills own ON own.vertex_id = src
LEFT JOIN skills theirs ON theirs.vertex_id = dst AND theirs.skill = own.skill
WHERE edge_label = 'reports_to' AND src IN (FROM people)
GROUP BY src, dst
