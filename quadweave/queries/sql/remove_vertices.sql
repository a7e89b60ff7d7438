-- with: quads, as_stored, projection, judged_calls, encoded, calls
own AS (
    FROM triples t
    SEMI JOIN vertices USING (g, s)
    SEMI JOIN (FROM calls WHERE op = 'remove_vertex') c ON c.g = t.g AND c.vertex = t.s
    WHERE in_main
)
SELECT s, predicate AS p, o, 'own' AS cause FROM own
UNION ALL
SELECT s, predicate, o, 'annotation' FROM triples WHERE in_main AND s IN (SELECT id FROM own)
