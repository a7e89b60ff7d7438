-- with: quads, as_stored, projection, request_texts, encoded, tokens, requests
value_holders AS MATERIALIZED (
    SELECT DISTINCT request_id, s AS holder
    FROM requests r
    JOIN wanted_keys USING (request_id)
    JOIN props v ON v.g = r.g AND v.value = r.sought
    WHERE element_kind = 'value' AND in_main
        AND (form IS NULL OR p = 'graph:vertexProperty:' || form)
)
SELECT request_id, name AS label, count(DISTINCT dst) AS vertices, count(*) AS edges
FROM value_holders JOIN edges ON dst = holder
WHERE in_main
GROUP BY ALL
