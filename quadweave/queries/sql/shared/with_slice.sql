-- Project the store after the slice has been declared in the catalog.
source AS (
    FROM stored
    UNION
    SELECT
        'http://graphs.example/catalog',
        '<' || iri || '>',
        if(graph_role = 'Vertex', 'rdfs:subClassOf', 'rdfs:subPropertyOf'),
        '<graph:' || graph_role || '>',
        'graph:' || graph_role,
        'iri'
    FROM slice_roles
    WHERE iri IS NOT NULL
        AND graph_role IN ('Vertex', 'edge', 'vertexProperty', 'edgeProperty', 'metaProperty')
)
