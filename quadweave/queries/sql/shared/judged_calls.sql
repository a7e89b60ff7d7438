-- Each call of the log with the reason why it is not live, and what it gives to encode.
judged_calls AS MATERIALIZED (
    SELECT
        *,
        op IN ('set_edge_property', 'set_meta_property', 'remove_edge_property',
            'remove_meta_property')
            AS annotates,
        if(op IN ('add_vertex', 'add_edge', 'set_vertex_property'), coalesce(attached, []), [])
            AS pairs,
        CASE
            WHEN NOT annotates AND op NOT IN (
                'add_vertex', 'add_edge', 'set_vertex_property', 'remove_edge',
                'remove_vertex_property', 'remove_vertex', 'set_variable', 'remove_variable'
            ) THEN 'unknown_op'
            WHEN op IN ('add_edge', 'set_vertex_property', 'remove_vertex') AND vertex_id IS NULL
                OR op = 'add_edge' AND target_id IS NULL
                OR (annotates OR op IN ('remove_edge', 'remove_vertex_property'))
                    AND element_id IS NULL
                THEN 'missing_id'
            WHEN op IN ('add_edge', 'set_vertex_property') AND element_id IS NOT NULL
                THEN 'id_not_allowed'
            WHEN op = 'add_edge' AND coalesce(element_label, '')[1] IN ('', '~')
                OR op = 'add_vertex' AND element_label[1] IN ('', '~') THEN 'bad_label'
            WHEN (annotates OR op IN ('set_vertex_property', 'set_variable', 'remove_variable'))
                AND coalesce(prop_key, '')[1] IN ('', '~')
                OR list_bool_or([coalesce(x.prop_key, '')[1] IN ('', '~') FOR x IN pairs])
                THEN 'bad_key'
            WHEN (annotates OR op IN ('set_vertex_property', 'set_variable')) AND value_text IS NULL
                OR list_bool_or([x.value_text IS NULL FOR x IN pairs]) THEN 'null_value'
            WHEN op = 'set_vertex_property' AND card NOT IN ('single', 'set', 'list')
                THEN 'bad_card'
            WHEN tx_id IN (SELECT tx_id FROM mutations WHERE op = 'commit') THEN NULL
            WHEN tx_id IN (SELECT tx_id FROM mutations WHERE op = 'rollback') THEN 'rolled_back'
            ELSE 'unfinished'
        END AS reason
    FROM (SELECT DISTINCT ON (seq) * FROM mutations WHERE op NOT IN ('commit', 'rollback'))
),
plain_values AS (
    SELECT prop_key, value_type, value_text FROM judged_calls
    UNION ALL
    SELECT unnest(pairs, recursive := true) FROM judged_calls
),
plain_names AS (SELECT vertex_id AS name FROM judged_calls UNION SELECT prop_key FROM plain_values)
