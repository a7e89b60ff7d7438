-- with: quads, as_stored, projection
SELECT id AS element_id, 'out' AS piece, s, predicate AS p, o FROM edges WHERE in_main
UNION SELECT id, 'in', o, '<rdfs:seeAlso>', dst FROM edges WHERE in_main
UNION SELECT id, 'key', s, predicate, o FROM props WHERE in_main
UNION SELECT id, 'value', o, '<rdf:value>', value FROM props WHERE in_main AND is_list
