-- with: quads, as_stored, projection, request_texts, encoded, tokens, requests
found AS (
    SELECT request_id, direction, e.id, e.name, src_id, a.label AS src_label, dst_id,
        b.label AS dst_label
    FROM requests r
    JOIN edges e ON e.g || e.id = r.g || r.id
    JOIN labelled a ON a.g || a.s = e.g || e.s
    JOIN labelled b ON b.g || b.s = e.g || e.dst
    WHERE element_kind = 'edge' AND e.in_main
)
SELECT request_id, id AS edge_id, name AS label, 'out' AS side, src_id AS vertex_id,
    src_label AS vertex_label
FROM found WHERE direction IN ('out', 'both')
UNION ALL
SELECT request_id, id, name, 'in', dst_id, dst_label FROM found WHERE direction IN ('in', 'both')
