-- with: quads, as_stored, projection, main_names, encoded
moved AS (
    SELECT term, form, if(is_iri
        AND NOT term ^@ '<urn:uuid:', '<http://data.example/id/' || form || '>', term)
        AS vertex
    FROM names JOIN encoded USING (name)
    WHERE g = 'http://graphs.example/main'
),
elements AS MATERIALIZED (
    SELECT x.*, '<http://data.example/' || folder || '/' || k.form || '>' AS new_p
    FROM (
        SELECT id, s, predicate, o, role, in_main, 'link' AS folder FROM edges
        UNION SELECT id, s, predicate, o, role, in_main, 'property' FROM props
        UNION SELECT id, s, predicate, o, role, in_main, 'link-property' FROM edge_props
        UNION SELECT id, s, predicate, o, role, in_main, 'meta' FROM meta_props
        UNION SELECT id, s, predicate, o, role, in_main, 'variable' FROM variables
    ) x
    JOIN moved k ON k.term = x.predicate
    WHERE in_main
),
owners AS (
    SELECT x.*, v.vertex FROM elements x JOIN moved v ON v.term = x.s
    WHERE role IN ('edge', 'vertexProperty')
),
types AS (
    SELECT v.vertex, '<http://data.example/class/' || c.form || '>' AS class
    FROM labelled l JOIN moved v ON v.term = l.s JOIN moved c ON c.term = l.class
    WHERE in_main
)
SELECT vertex AS s, '<rdf:type>' AS p, class AS o FROM types
UNION SELECT class, '<rdfs:subClassOf>', '<graph:Vertex>' FROM types
UNION SELECT new_p, '<rdfs:subPropertyOf>', '<graph:' || role || '>' FROM elements
UNION SELECT vertex, new_p, o FROM owners
UNION SELECT o, '<rdfs:seeAlso>', vertex FROM edges JOIN moved ON term = dst WHERE in_main
UNION SELECT o, '<rdf:value>', value FROM props WHERE in_main AND is_list
UNION SELECT '<<' || w.vertex || ' ' || w.new_p || ' ' || w.o || '>>', a.new_p, a.o
FROM owners w JOIN elements a ON a.s = w.id
    AND a.role = if(w.role = 'edge', 'edgeProperty', 'metaProperty')
UNION SELECT s, new_p, o FROM elements WHERE role = 'variable'
UNION SELECT s, '<rdf:type>', '<graph:Variables>' FROM holders
WHERE g = 'http://graphs.example/main'
