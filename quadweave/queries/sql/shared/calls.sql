-- The live calls in stored terms.
calls AS MATERIALIZED (
    SELECT c.*, v.vertex, k.form AS key_form, t.term AS value
    FROM judged_calls c
    LEFT JOIN encoded v ON v.name = c.vertex_id
    LEFT JOIN encoded k ON k.name = c.prop_key
    LEFT JOIN value_terms t ON t.type_name = coalesce(c.value_type, 'string')
        AND t.text = c.value_text
    WHERE reason IS NULL
)
