-- with: quads, united, projection
SELECT
    v.s AS resource,
    count(*) AS labels,
    (SELECT count(*) FROM edges e WHERE e.s = v.s) AS out_edges,
    (SELECT count(*) FROM edges e WHERE e.dst = v.s) AS in_edges,
    (SELECT count(*) FROM props x WHERE x.s = v.s) AS properties
FROM labelled v
GROUP BY v.s
