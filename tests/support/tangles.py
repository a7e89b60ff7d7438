"""A small test graph covering every element encoding, in both complete and incomplete forms."""

VERTEX = "<graph:vertexLabel:thing>"
OTHER = "<graph:vertexLabel:other>"
NEXT = "graph:edgeLabel:next"
SIZE = "graph:vertexProperty:size"
A, B, C, GHOST = (f"<graph:vertexId:{name}>" for name in ("a", "b", "c", "ghost"))
EIGHT = '"8"^^<xsd:int>'
LONG_EIGHT = '"8"^^<xsd:long>'
QUOTING = r'"say \"8\"\n"'
LONG_TEXT = f'"{"x" * 3000}"'


def node(node_id):
    return f"<urn:uuid:{node_id}>"


def format_quoted_triple(s, p, o):
    return f"<<{s} <{p}> {o}>>"


TRIPLES = [
    *((label, "rdfs:subClassOf", "<graph:Vertex>") for label in (VERTEX, OTHER)),
    (f"<{NEXT}>", "rdfs:subPropertyOf", "<graph:edge>"),
    (f"<{SIZE}>", "rdfs:subPropertyOf", "<graph:vertexProperty>"),
    ("<k:note>", "rdfs:subPropertyOf", "<graph:edgeProperty>"),
    ("<k:note>", "rdfs:subPropertyOf", "<graph:metaProperty>"),
    ("<k:note>", "rdfs:subPropertyOf", "<graph:variable>"),
    *((vertex, "rdf:type", VERTEX) for vertex in (A, B, C, "_:graph:vertexId:b")),
    (B, "rdf:type", OTHER),
    (GHOST, "rdf:type", "<undeclared>"),
    # Edges via intermediate nodes: parallel edges, a self-loop, a node with two targets, and
    # dangling edges.
    *((A, NEXT, node(node_id)) for node_id in (1, 2, 3, 4)),
    *((node(node_id), "rdfs:seeAlso", B) for node_id in (1, 2, 5, 6, 7)),
    (node(2), "rdfs:seeAlso", C),
    (node(3), "rdfs:seeAlso", GHOST),
    (B, NEXT, node(5)),
    (GHOST, NEXT, node(6)),
    # Direct edges, including one to a blank node whose label matches an IRI.
    *((source, NEXT, B) for source in (B, C, GHOST)),
    (A, NEXT, "_:graph:vertexId:b"),
    (A, NEXT, GHOST),
    # Literals with the same lexical form, list entries, and resource-valued properties.
    *((vertex, SIZE, EIGHT) for vertex in (A, B, GHOST)),
    *(
        (C, SIZE, value)
        for value in (LONG_EIGHT, '"8"', QUOTING, LONG_TEXT, B, "<list>")
    ),
    *((B, SIZE, node(node_id)) for node_id in (8, 9)),
    *((entry, "rdf:value", EIGHT) for entry in (node(8), node(9), node(10), "<list>")),
    (node(9), "rdf:value", '"9"'),
    # Annotations on visible and hidden elements, and graph variables.
    *(
        (format_quoted_triple(A, NEXT, node(node_id)), "k:note", '"edge"')
        for node_id in (2, 3)
    ),
    (format_quoted_triple(C, NEXT, B), "k:note", '"plain edge"'),
    *(
        (format_quoted_triple(vertex, SIZE, EIGHT), "k:note", '"value"')
        for vertex in (A, GHOST)
    ),
    (format_quoted_triple(B, SIZE, node(9)), "k:note", '"entry"'),
    ("<settings>", "rdf:type", "<graph:Variables>"),
    *((subject, "k:note", '"variable"') for subject in ("<settings>", A)),
]
