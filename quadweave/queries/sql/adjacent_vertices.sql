-- with: quads, as_stored, projection, request_texts, encoded, tokens, requests
SELECT request_id, other_id AS neighbour_id, other_label AS neighbour_label, count(*) AS times
FROM incidences
WHERE in_main
GROUP BY ALL
