-- with: quads, as_stored, projection
judged AS (
    SELECT *, id IN (
        SELECT s FROM edge_props
        WHERE in_main AND p = 'graph:edgeProperty:since' AND datatype = 'xsd:long'
            AND regexp_full_match(text, '[+-]?\d+') AND try_cast(text AS BIGINT) < 1719792000
    ) AS expires
    FROM edges
    WHERE in_main
),
deleted AS (
    SELECT name, s, p, o FROM judged WHERE expires
    UNION SELECT name, o, 'rdfs:seeAlso', dst FROM judged WHERE expires
    UNION SELECT e.name, a.s, a.p, a.o FROM judged e JOIN triples a ON a.g = e.g AND a.s = e.id
    WHERE expires
)
SELECT
    name AS label, count(*) AS edges_before, count(*) FILTER (NOT expires) AS edges_after,
    (SELECT count(*) FROM deleted WHERE deleted.name = judged.name) AS triples_deleted
FROM judged
GROUP BY name
