-- with: quads, as_stored, projection, equipment
dropped AS (
    SELECT s FROM members WHERE label = 'device'
    INTERSECT
    SELECT s FROM cells WHERE key = 'active' AND datatype = 'xsd:boolean' AND text IN ('false', '0')
    EXCEPT
    SELECT dst FROM hops WHERE label = 'owns'
),
own AS (FROM triples WHERE in_main AND s IN (FROM dropped))
SELECT 'delete' AS change, s, predicate AS p, o FROM own
UNION ALL
SELECT 'delete', s, predicate, o FROM triples WHERE in_main AND s IN (SELECT id FROM own)
