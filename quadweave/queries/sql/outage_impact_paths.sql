-- with: quads, as_stored, projection, equipment, request_texts, encoded, asked
links AS (
    SELECT 'out' AS side, s AS origin, id AS link_id, dst AS peer FROM hops WHERE label = 'links_to'
    UNION ALL
    SELECT 'in', dst, id, s FROM hops WHERE label = 'links_to'
),
main_labels AS MATERIALIZED (SELECT s, label FROM labelled WHERE in_main)
SELECT
    request_id, links.*, a.label AS peer_label, owns.id AS owns_id, owns.s AS owner,
    b.label AS owner_label
FROM asked
JOIN links ON origin = vertex
JOIN hops owns ON owns.dst = peer AND owns.label = 'owns'
JOIN main_labels a ON a.s = peer
JOIN main_labels b ON b.s = owns.s
