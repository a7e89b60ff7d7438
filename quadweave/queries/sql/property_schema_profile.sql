-- with: quads, as_stored, projection
named AS (SELECT DISTINCT s, label FROM labelled WHERE in_main),
per_vertex AS (
    SELECT label, name AS prop_key, datatype, s, count(*) AS n, count(*) FILTER (is_list) AS entries
    FROM props JOIN named USING (s)
    WHERE in_main
    GROUP BY ALL
)
SELECT
    label, prop_key, datatype, count(*) AS vertices, sum(n)::BIGINT AS properties,
    sum(entries)::BIGINT AS list_entries, max(n) AS max_per_vertex,
    count(*) / (SELECT count(*) FROM named WHERE named.label = per_vertex.label) AS coverage
FROM per_vertex
GROUP BY label, prop_key, datatype
