-- The edges added to the catalog, and the writes of their properties.
added AS MATERIALIZED (
    SELECT
        g, seq, pairs, '<' || vertex_id || '>' AS s, '<' || element_label || '>' AS p,
        '<' || target_id || '>' AS o
    FROM calls
    WHERE op = 'add_edge' AND g = 'http://graphs.example/catalog'
        AND s IN (SELECT s FROM vertices WHERE in_catalog)
        AND o IN (SELECT s FROM vertices WHERE in_catalog)
),
writes AS (
    SELECT
        g, '<<' || e.s || ' ' || e.p || ' ' || e.o || '>>' AS s, '<' || pair.prop_key || '>' AS p,
        t.term AS o, [seq, place] AS moment, true AS is_set, '<graph:edgeProperty>' AS role
    FROM (SELECT *, unnest(pairs) AS pair, generate_subscripts(pairs, 1) AS place FROM added) e
    JOIN value_terms t ON t.type_name = coalesce(pair.value_type, 'string')
        AND t.text = pair.value_text
)
