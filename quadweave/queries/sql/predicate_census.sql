-- with: quads, as_stored, projection
declared AS (
    SELECT g, s[2:-2] AS p, string_agg(text[7:], ',' ORDER BY text) AS roles
    FROM triples t
    WHERE t.p = 'rdfs:subPropertyOf' AND regexp_matches(s, '^<[^<]')
        AND regexp_full_match(o, '<graph:(edge|edgeProperty|metaProperty|variable|vertexProperty)>')
    GROUP BY g, s
)
SELECT
    nullif(g, '') AS g,
    p,
    coalesce(roles, 'foreign') AS roles,
    count(s) AS triples,
    count(*) FILTER (s ^@ '<<') AS annotations,
    count(*) FILTER (o ^@ '"') AS literals
FROM (FROM triples FULL JOIN declared USING (g, p))
GROUP BY ALL
