-- with: quads, as_stored, projection
SELECT e.id AS edge_id, e.name AS label, src_id, a.label AS src_label, dst_id, b.label AS dst_label
FROM edges e
JOIN labelled a ON a.g || a.s = e.g || e.s
JOIN labelled b ON b.g || b.s = e.g || e.dst
WHERE e.in_main
