-- with: table_names, encoded, table_graph
licenses AS (SELECT DISTINCT vertex_id, value_text AS license FROM facts WHERE prop_key = 'license'),
emails AS (
    SELECT DISTINCT vertex_id AS contact, value_text AS email FROM facts WHERE prop_key = 'email'
),
maintained AS (SELECT src, dst FROM links WHERE edge_label = 'maintains'),
conflicts AS (
    SELECT d.src AS package, d.dst AS dependency, l.license
    FROM links d
    JOIN licenses l ON l.vertex_id = d.dst
    ANTI JOIN licenses own ON own.vertex_id = d.src AND own.license = l.license
    ANTI JOIN (SELECT a.dst AS one, b.dst AS other FROM maintained a JOIN maintained b USING (src))
        ON one = d.src AND other = d.dst
    WHERE d.edge_label = 'depends_on'
        AND d.src IN (FROM packages)
        AND d.src IN (SELECT vertex_id FROM licenses)
),
contacts AS (
    SELECT DISTINCT a.dst AS package, b.dst AS dependency, b.src AS contact
    FROM maintained a
    JOIN links f ON f.edge_label = 'follows' AND f.src = a.src
    JOIN maintained b ON b.src = f.dst
)
SELECT package, dependency, license, contact, email
FROM conflicts LEFT JOIN contacts USING (package, dependency) LEFT JOIN emails USING (contact)
