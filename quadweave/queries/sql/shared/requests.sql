-- The read requests in stored terms, their filters, and the edges that they ask for.
parsed_ids AS (
    SELECT text_id AS request_id, terms, '<<' || array_to_string(terms, ' ') || '>>' AS id
    FROM tokenised
    WHERE regexp_full_match(shape, ' ?\( ?[IB] I [IBL] ?\) ?')
),
requests AS MATERIALIZED (
    SELECT
        l.*,
        l.g = 'http://graphs.example/catalog' AS on_catalog,
        if(on_catalog, '<' || l.element_id || '>', e.vertex) AS vertex,
        i.id,
        v.term AS sought
    FROM lookups l
    LEFT JOIN encoded e ON e.name = l.element_id
    LEFT JOIN parsed_ids i USING (request_id)
    LEFT JOIN value_terms v ON v.type_name = coalesce(l.value_type, 'string')
        AND v.text = l.value_text
),
wanted_labels AS (
    SELECT request_id, if(on_catalog, name, 'graph:edgeLabel:' || form) AS p
    FROM (SELECT request_id, on_catalog, unnest(edge_labels) AS name FROM requests)
    JOIN encoded USING (name)
    UNION ALL
    SELECT request_id, '*' FROM requests WHERE coalesce(len(edge_labels), 0) = 0
),
wanted_keys AS (
    SELECT request_id, form
    FROM (SELECT request_id, unnest(prop_keys) AS name FROM requests) JOIN encoded USING (name)
    UNION
    SELECT request_id, NULL FROM requests WHERE coalesce(len(prop_keys), 0) = 0
),
edge_ends AS MATERIALIZED (
    SELECT e.*, far.vertex_id AS other_id, far.label AS other_label
    FROM (
        SELECT *, 'out' AS side, s AS near, dst AS other FROM edges
        UNION ALL
        SELECT *, 'in', dst, s FROM edges
    ) e
    JOIN labelled far ON far.g = e.g AND far.s = e.other
),
wanted_edges AS MATERIALIZED (
    FROM requests JOIN wanted_labels USING (request_id) WHERE element_kind = 'vertex'
),
incidences AS (
    SELECT request_id, side, e.id AS edge_id, name AS label, other_id, other_label, in_main,
        in_catalog
    FROM wanted_edges r JOIN edge_ends e ON e.g = r.g AND e.near = r.vertex
    WHERE direction IN (side, 'both') AND r.p IN (e.p, '*')
)
