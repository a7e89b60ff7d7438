-- with: quads, as_stored, projection
SELECT
    nullif(t.g, '') AS g,
    count(*) AS triples,
    (SELECT count(*) FROM vertices x WHERE x.g = t.g) AS vertices,
    (SELECT count(*) FROM edges x WHERE x.g = t.g) AS edges,
    (SELECT count(*) FROM props x WHERE x.g = t.g) AS vertex_properties,
    (SELECT count(*) FROM edge_props x WHERE x.g = t.g) AS edge_properties,
    (SELECT count(*) FROM meta_props x WHERE x.g = t.g) AS meta_properties,
    (SELECT count(*) FROM variables x WHERE x.g = t.g) AS variables
FROM triples t
GROUP BY t.g
