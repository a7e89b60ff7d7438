-- with: quads, as_stored, projection, judged_calls, encoded, calls
removed AS (
    FROM edges e SEMI JOIN (FROM calls WHERE op = 'remove_edge') c ON c.g = e.g
        AND c.element_id = e.id
    WHERE in_main
)
SELECT id AS edge_id, 'out' AS piece, s, predicate AS p, o FROM removed
UNION SELECT id, 'in', o, '<rdfs:seeAlso>', dst FROM removed
UNION SELECT s, 'annotation', s, predicate, o FROM triples WHERE in_main
    AND s IN (SELECT id FROM removed)
