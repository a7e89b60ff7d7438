-- with: quads, as_stored, projection, request_texts, encoded, tokens, requests
SELECT request_id, vertex_id, label
FROM requests r JOIN labelled v ON v.g = r.g AND v.s = r.vertex
WHERE element_kind = 'vertex' AND (in_main OR in_catalog)
