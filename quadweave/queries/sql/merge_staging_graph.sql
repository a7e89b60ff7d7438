-- with: quads, as_stored, projection
revised AS (FROM props WHERE g = 'http://graphs.example/staging'),
stale AS (FROM props SEMI JOIN revised USING (s, p) ANTI JOIN revised r2 USING (id) WHERE in_main),
staged AS (SELECT s, predicate AS p, o FROM triples WHERE g = 'http://graphs.example/staging'),
dropped AS (
    SELECT s, predicate, o FROM stale
    UNION SELECT o, '<rdf:value>', value FROM stale WHERE is_list
    UNION SELECT s, predicate, o FROM triples WHERE in_main AND s IN (SELECT id FROM stale)
)
SELECT 'insert' AS change, *
FROM (FROM staged EXCEPT SELECT s, predicate, o FROM triples WHERE in_main)
UNION ALL
SELECT 'delete', * FROM (FROM dropped EXCEPT FROM staged)
