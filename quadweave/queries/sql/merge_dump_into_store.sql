-- with: quads, dump_texts, tokens, statements
seen AS (
    SELECT g, bool_or(is_stored) AS is_stored, bool_or(NOT is_stored) AS is_delivered
    FROM (
        SELECT nullif(g, '') AS g, s, p, o, true AS is_stored FROM stored
        UNION ALL
        SELECT g, s, p[2:-2], o, false FROM statements
    )
    GROUP BY g, s, p, o
)
SELECT
    g,
    count(*) FILTER (is_stored) AS triples_before,
    count(*) FILTER (NOT is_stored) AS inserted,
    count(*) FILTER (is_stored AND is_delivered) AS already_present,
    count(*) AS triples_after
FROM seen
GROUP BY g
