-- with: table_names, encoded, table_graph
-- Nodes are open, so any text that tells them apart stands in for them.
written AS MATERIALIZED (
    SELECT 'graph:edgeLabel:' || form AS p, src AS s, 'node ' || edge_id AS o
    FROM arcs JOIN encoded ON name = edge_label
    UNION ALL
    SELECT 'graph:edgeProperty:' || name, edge_id::VARCHAR, value
    FROM (UNPIVOT (SELECT edge_id, COLUMNS('weight|created_at|channel')::VARCHAR FROM arcs)
        ON weight, created_at, channel)
    UNION ALL
    SELECT 'graph:vertexProperty:' || form, vertex_id, coalesce('node ' || entry, term)
    FROM facts JOIN encoded ON name = prop_key
    UNION ALL
    SELECT
        'graph:metaProperty:' || form,
        (vertex_id, prop_key, term, entry)::VARCHAR,
        coalesce(last_pair.value_type, 'string') || ' ' || last_pair.value_text
    FROM meta_facts JOIN encoded ON name = meta_key
),
everything AS (
    FROM written
    UNION ALL SELECT 'rdf:type', vertex_id, label FROM node_labels
    UNION ALL SELECT 'rdfs:seeAlso', edge_id::VARCHAR, dst FROM arcs
    UNION ALL SELECT 'rdf:value', entry::VARCHAR, term FROM facts WHERE entry IS NOT NULL
    UNION ALL SELECT DISTINCT 'rdfs:subClassOf', label, 'Vertex' FROM node_labels
    UNION ALL SELECT DISTINCT 'rdfs:subPropertyOf', p, split_part(p, ':', 2) FROM written
)
SELECT p, count(*) AS triples, count(DISTINCT s) AS subjects, count(DISTINCT o) AS objects
FROM everything
GROUP BY p
