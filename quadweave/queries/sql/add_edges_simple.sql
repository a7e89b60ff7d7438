-- with: quads, as_stored, projection, judged_calls, encoded, calls, simple_edge_writes, overwritten
SELECT * FROM net_change
UNION ALL
SELECT 'insert', * FROM (
    (SELECT s, p, o FROM added UNION SELECT p, '<rdfs:subPropertyOf>', '<graph:edge>' FROM added)
    EXCEPT
    SELECT s, predicate, o FROM triples WHERE in_catalog
)
