-- with: quads, as_stored, projection, judged_calls, encoded, calls
removed AS (
    FROM props v
    SEMI JOIN (FROM calls WHERE op = 'remove_vertex_property') c ON c.g = v.g
        AND c.element_id = v.id
    WHERE in_main
)
SELECT id AS property_id, 'key' AS piece, s, predicate AS p, o FROM removed
UNION SELECT id, 'value', o, '<rdf:value>', value FROM removed WHERE is_list
UNION SELECT s, 'annotation', s, predicate, o FROM triples WHERE in_main
    AND s IN (SELECT id FROM removed)
