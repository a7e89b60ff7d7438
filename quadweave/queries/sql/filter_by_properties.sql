-- with: table_names, encoded, table_graph
SELECT 'active_people' AS filter_name, vertex_id
FROM people JOIN facts USING (vertex_id)
GROUP BY vertex_id
HAVING bool_or(prop_key = 'karma' AND number >= 100 AND number < 1000)
    AND bool_or(prop_key = 'country' AND value_text IN ('Velquoria', 'Kethmar', 'Ånderlö'))
    AND bool_or(prop_key = 'email')
    AND NOT bool_or(prop_key = 'suspended')
UNION ALL
SELECT 'outlier_packages', vertex_id
FROM packages JOIN facts USING (vertex_id)
GROUP BY vertex_id
HAVING bool_or(prop_key = 'downloads' AND number NOT BETWEEN 10 AND 1000000)
    AND bool_or(prop_key = 'license' AND value_text NOT IN ('closed', 'share-alike'))
