-- with: quads, with_slice, projection
SELECT 'vertex' AS kind, vertex_id, label AS name, NULL AS value, NULL AS sub_key, NULL AS sub_value
FROM labelled WHERE in_catalog
UNION ALL SELECT 'edge', src_id, name, dst_id, NULL, NULL FROM edges WHERE in_catalog
UNION ALL SELECT 'vertex_property', vertex_id, name, value, NULL, NULL FROM props WHERE in_catalog
UNION ALL SELECT 'edge_property', e.src_id, e.name, e.dst_id, a.name, a.o
FROM edges e JOIN edge_props a ON a.g = e.g AND a.s = e.id WHERE e.in_catalog
UNION ALL SELECT 'meta_property', v.vertex_id, v.name, v.value, a.name, a.o
FROM props v JOIN meta_props a ON a.g = v.g AND a.s = v.id WHERE v.in_catalog
UNION ALL SELECT 'variable', NULL, name, o, NULL, NULL FROM variables WHERE in_catalog
