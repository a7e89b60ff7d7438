-- with: quads, as_stored, projection
SELECT
    v.vertex_id,
    count(DISTINCT label) AS labels,
    (SELECT count(*) FROM edges e WHERE e.in_main AND e.src_id = v.vertex_id) AS edges,
    (SELECT count(*) FROM props x WHERE x.in_main AND x.vertex_id = v.vertex_id) AS properties,
    (
        SELECT count(*) FROM edges e JOIN edge_props a ON a.g = e.g AND a.s = e.id
        WHERE e.in_main AND e.src_id = v.vertex_id
    ) AS edge_properties,
    (
        SELECT count(*) FROM props x JOIN meta_props a ON a.g = x.g AND a.s = x.id
        WHERE x.in_main AND x.vertex_id = v.vertex_id
    ) AS meta_properties
FROM labelled v
WHERE v.in_main
GROUP BY v.vertex_id
