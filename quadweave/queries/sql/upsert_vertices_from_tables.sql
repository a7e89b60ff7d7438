-- with: quads, as_stored, projection, table_names, encoded, table_graph
written AS (
    SELECT v.vertex AS s, 'graph:vertexProperty:' || k.form AS p, arg_max(term, prop_id) AS term
    FROM property_rows JOIN encoded v ON v.name = vertex_id JOIN encoded k ON k.name = prop_key
    WHERE entry IS NULL
    GROUP BY ALL
),
met AS (SELECT s, is_list OR value <> term AS goes FROM props JOIN written USING (s, p)
    WHERE in_main),
counted AS (
    SELECT
        n.vertex_id,
        v.vertex IN (SELECT s FROM vertices WHERE in_main) AS existed,
        count(*) FILTER (held.s IS NULL) AS labels_added,
        (SELECT count(*) FROM written WHERE written.s = v.vertex)
            - (SELECT count(*) FROM met WHERE met.s = v.vertex AND NOT goes) AS values_added,
        (SELECT count(*) FROM met WHERE met.s = v.vertex AND goes) AS values_removed
    FROM node_labels n
    JOIN encoded v ON v.name = n.vertex_id
    JOIN encoded c ON c.name = n.label
    LEFT JOIN (FROM labelled WHERE in_main) held
        ON held.s = v.vertex AND held.class = '<graph:vertexLabel:' || c.form || '>'
    GROUP BY n.vertex_id, v.vertex
)
SELECT vertex_id, CASE
    WHEN NOT existed THEN 'created'
    WHEN labels_added + values_added + values_removed = 0 THEN 'unchanged'
    ELSE 'updated'
END AS action, labels_added, values_added, values_removed
FROM counted
