-- with: quads, as_stored, projection, request_texts, encoded, tokens, requests
SELECT request_id, s AS resource, vertex_id, count(*) AS matches
FROM requests r
JOIN wanted_keys USING (request_id)
JOIN props v ON v.g = r.g AND v.value = r.sought
WHERE element_kind = 'value' AND in_main AND (form IS NULL OR p = 'graph:vertexProperty:' || form)
GROUP BY ALL
