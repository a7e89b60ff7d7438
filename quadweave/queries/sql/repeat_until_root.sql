-- with: table_names, encoded, table_graph
reports AS (FROM links WHERE edge_label = 'reports_to'),
reach(src, dst, hops) USING KEY (src, dst) AS (
    SELECT src, dst, 1 FROM reports
    UNION ALL
    SELECT DISTINCT r.src, e.dst, r.hops + 1
    FROM reach r JOIN reports e ON e.src = r.dst
    WHERE NOT EXISTS (FROM recurring.reach seen WHERE seen.src = r.src AND seen.dst = e.dst)
)
SELECT src AS vertex_id, dst AS root_id, hops
FROM (SELECT DISTINCT src FROM reports)
LEFT JOIN (FROM reach WHERE dst NOT IN (SELECT src FROM reports)) USING (src)
