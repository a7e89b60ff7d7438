-- with: quads, as_stored, projection
main AS MATERIALIZED (FROM triples WHERE in_main)
SELECT s, predicate AS p, o, if(main.p = 'rdf:value', 'list_node', 'edge_node') AS kind
FROM main
WHERE main.p IN ('rdfs:seeAlso', 'rdf:value') AND s ^@ '<urn:uuid:'
    AND s NOT IN (SELECT o FROM main) AND s NOT IN (SELECT s FROM vertices WHERE in_main)
UNION ALL
SELECT s, predicate, o, 'annotation' FROM main WHERE s ^@ '<<' AND s NOT IN (SELECT id FROM main)
