-- with: table_names, encoded
SELECT DISTINCT
    vertex_id, vertex[2:-2] AS iri, if(vertex ^@ '<urn:', lower(vertex_id), vertex_id) AS decoded_id
FROM graph_vertices JOIN encoded ON name = vertex_id
