-- with: quads, as_stored, projection, request_texts, encoded, tokens, requests
SELECT
    request_id, id IS NOT NULL AS is_valid, terms[1] AS s, terms[2] AS p, terms[3] AS o,
    id AS canonical_id
FROM lookups LEFT JOIN parsed_ids USING (request_id)
WHERE element_kind IN ('edge', 'property')
