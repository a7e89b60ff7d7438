-- with: table_names, encoded, table_graph
called AS (
    SELECT DISTINCT
        vertex_id,
        translate(value_text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS name
    FROM facts
    WHERE prop_key = 'name' AND vertex_id IN (FROM packages)
),
alike(vertex_id, other) AS (
    SELECT vertex_id, vertex_id FROM nodes
    UNION
    SELECT alike.vertex_id, b.vertex_id
    FROM alike JOIN called a ON a.vertex_id = other JOIN called b USING (name)
),
survivors AS (SELECT vertex_id, min(other) AS merged_into FROM alike GROUP BY vertex_id),
parts AS (
    SELECT vertex_id, 'member' AS kind, [vertex_id] AS identity FROM nodes
    UNION ALL SELECT vertex_id, 'label', [label] FROM node_labels
    UNION ALL SELECT vertex_id, 'property', [prop_key, term, entry::VARCHAR] FROM facts
    UNION ALL SELECT vertex_id, 'meta', [prop_key, term, entry::VARCHAR, meta_key] FROM meta_facts
    UNION ALL SELECT src, 'out', [edge_id::VARCHAR] FROM arcs
    UNION ALL SELECT dst, 'in', [edge_id::VARCHAR] FROM arcs
),
counts AS (
    SELECT
        merged_into,
        count(*) FILTER (kind = 'member') AS members,
        count(*) FILTER (kind = 'label') AS labels,
        count(*) FILTER (kind = 'property') AS properties,
        count(*) FILTER (kind = 'meta') AS meta_properties,
        count(*) FILTER (kind = 'out') AS out_edges,
        count(*) FILTER (kind = 'in') AS in_edges
    FROM (SELECT DISTINCT merged_into, kind, identity FROM parts JOIN survivors USING (vertex_id))
    GROUP BY merged_into
)
SELECT * FROM survivors JOIN counts USING (merged_into)
