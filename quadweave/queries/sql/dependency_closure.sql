-- with: table_names, encoded, table_graph
reach(src, dst, hops) USING KEY (src, dst) AS (
    SELECT vertex_id, vertex_id, 0 FROM nodes
    UNION ALL
    SELECT DISTINCT r.src, e.dst, r.hops + 1
    FROM reach r JOIN links e ON e.src = r.dst AND e.edge_label = 'depends_on'
    WHERE NOT EXISTS (FROM recurring.reach seen WHERE seen.src = r.src AND seen.dst = e.dst)
)
SELECT * FROM reach WHERE hops > 0
