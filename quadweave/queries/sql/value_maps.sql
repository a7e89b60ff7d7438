-- with: table_names, encoded, table_graph
SELECT vertex_id, prop_key, labels, count(term) AS value_count,
    string_agg(term, ' ' ORDER BY term) AS value_list
FROM (SELECT vertex_id, string_agg(label, ',' ORDER BY label) AS labels
    FROM node_labels GROUP BY ALL)
LEFT JOIN facts USING (vertex_id)
GROUP BY ALL
