-- with: table_names, encoded, table_graph
counted AS (
    SELECT src AS person, value_text AS license, count(DISTINCT dst) AS packages
    FROM links JOIN facts ON vertex_id = dst AND prop_key = 'license'
    WHERE edge_label = 'maintains' AND src IN (FROM people)
    GROUP BY ALL
)
SELECT
    person,
    count(*) AS licenses,
    sum(packages)::BIGINT AS grants,
    array_to_string(list(license ORDER BY packages DESC, license)[:3], ',') AS main_licenses
FROM counted
GROUP BY person
