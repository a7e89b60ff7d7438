-- with: quads, as_stored, projection, request_texts, encoded, tokens, requests
SELECT request_id, side, edge_id, label, other_id, other_label FROM incidences WHERE in_main
