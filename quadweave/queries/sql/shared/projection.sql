-- The elements of every graph of `source`, with their decoded names.
-- Graph and term are joined as one text, so that no plan joins on the graph alone.
triples AS MATERIALIZED (
    SELECT
        *,
        '<' || p || '>' AS predicate,
        '<<' || s || ' <' || p || '> ' || o || '>>' AS id,
        g = 'http://graphs.example/main' AS in_main,
        g = 'http://graphs.example/catalog' AS in_catalog
    FROM source
),
names AS MATERIALIZED (
    SELECT
        g,
        term,
        regexp_matches(term, '^<[^<]') AS is_iri,
        CASE WHEN is_iri THEN term[2:-2] WHEN term ^@ '_:' THEN term[3:] ELSE term END AS bare,
        split_part(bare, CASE WHEN '#' IN bare THEN '#' WHEN '/' IN bare THEN '/' ELSE ':' END, -1)
            AS local_name,
        CASE
            WHEN in_catalog OR NOT is_iri THEN bare
            WHEN NOT regexp_full_match(local_name, '([^%]|%[0-9A-Fa-f]{2})*') THEN local_name
            ELSE coalesce(try(url_decode(replace(local_name, '+', ' '))), local_name)
        END AS name,
        if(term ^@ '<urn:uuid:' AND NOT in_catalog, lower(term[11:-2]), name) AS vertex_id
    FROM (SELECT DISTINCT g, in_catalog, s AS term FROM triples)
),
with_role AS MATERIALIZED (
    SELECT t.*, d.text[7:] AS role, n.name
    FROM triples t
    JOIN triples d ON d.g || d.s = t.g || t.predicate
    JOIN names n ON n.g || n.term = t.g || t.predicate
    WHERE d.p = 'rdfs:subPropertyOf' AND d.o ^@ '<graph:'
),
labelled AS MATERIALIZED (
    SELECT t.g, t.in_main, t.in_catalog, t.s, t.o AS class, v.vertex_id, c.name AS label
    FROM triples t
    JOIN triples d ON d.g || d.s = t.g || t.o
    JOIN names v ON v.g || v.term = t.g || t.s
    JOIN names c ON c.g || c.term = t.g || t.o
    WHERE t.p = 'rdf:type' AND d.p = 'rdfs:subClassOf' AND d.o = '<graph:Vertex>'
),
vertices AS MATERIALIZED (SELECT DISTINCT g, in_main, in_catalog, s, vertex_id FROM labelled),
edges AS MATERIALIZED (
    SELECT e.*, a.vertex_id AS src_id, b.vertex_id AS dst_id
    FROM (
        SELECT *, o AS dst FROM with_role WHERE role = 'edge' AND in_catalog
        UNION ALL
        SELECT t.*, x.o
        FROM with_role t JOIN triples x ON x.g || x.s = t.g || t.o
        WHERE t.role = 'edge' AND NOT t.in_catalog AND x.p = 'rdfs:seeAlso'
    ) e
    JOIN vertices a ON a.g || a.s = e.g || e.s
    JOIN vertices b ON b.g || b.s = e.g || e.dst
),
props AS MATERIALIZED (
    SELECT
        t.* REPLACE (coalesce(x.text, t.text) AS text,
            coalesce(x.datatype, t.datatype) AS datatype),
        v.vertex_id,
        coalesce(x.o, t.o) AS value,
        x.o IS NOT NULL AS is_list
    FROM with_role t
    JOIN vertices v ON v.g || v.s = t.g || t.s
    LEFT JOIN (FROM triples WHERE p = 'rdf:value') x ON x.g || x.s = t.g || t.o
    WHERE t.role = 'vertexProperty'
),
edge_props AS MATERIALIZED (
    FROM with_role t SEMI JOIN edges e ON e.g || e.id = t.g || t.s WHERE t.role = 'edgeProperty'
),
meta_props AS MATERIALIZED (
    FROM with_role t SEMI JOIN props v ON v.g || v.id = t.g || t.s WHERE t.role = 'metaProperty'
),
holders AS (SELECT g, s FROM triples WHERE p = 'rdf:type' AND o = '<graph:Variables>'),
variables AS (FROM with_role SEMI JOIN holders USING (g, s) WHERE role = 'variable')
