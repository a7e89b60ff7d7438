-- with: quads, as_stored, projection
SELECT
    s AS resource, class AS label_term, vertex_id, label,
    count(DISTINCT s) OVER (PARTITION BY vertex_id) AS resources_with_id
FROM labelled
WHERE in_main
