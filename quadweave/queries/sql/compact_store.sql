-- with: quads
SELECT
    q.g,
    count(*) AS rows_before,
    (SELECT count(*) FROM stored WHERE stored.g = coalesce(q.g, '')) AS rows_after
FROM quads q
GROUP BY q.g
