-- The rows of the graph tables that count.
node_labels AS MATERIALIZED (
    SELECT DISTINCT vertex_id, coalesce(vertex_label, 'vertex') AS label
    FROM graph_vertices
    WHERE label[1] NOT IN ('', '~')
),
nodes AS (SELECT DISTINCT vertex_id FROM node_labels),
people AS (SELECT vertex_id FROM node_labels WHERE label = 'person'),
packages AS (SELECT vertex_id FROM node_labels WHERE label = 'package'),
arcs AS MATERIALIZED (
    SELECT DISTINCT * REPLACE (if(isfinite(weight), weight, NULL) AS weight)
    FROM graph_edges
    WHERE edge_label[1] NOT IN ('', '~') AND src IN (FROM nodes) AND dst IN (FROM nodes)
),
links AS MATERIALIZED (SELECT src, edge_label, dst, count(*) AS parallel FROM arcs GROUP BY ALL),
property_rows AS MATERIALIZED (
    SELECT DISTINCT r.*, t.type_name, t.term, if(is_list, prop_id, NULL) AS entry
    FROM graph_properties r
    JOIN value_terms t ON t.type_name = coalesce(r.value_type, 'string') AND t.text = r.value_text
    WHERE vertex_id IN (FROM nodes)
        AND prop_key[1] NOT IN ('', '~')
        AND list_bool_or(
            [coalesce(x.prop_key, '')[1] IN ('', '~') OR x.value_text IS NULL FOR x IN meta]
        ) IS NOT TRUE
),
facts AS MATERIALIZED (
    SELECT DISTINCT
        vertex_id, prop_key, type_name, value_text, term, entry,
        CASE WHEN regexp_full_match(value_text, '[+-]?[0-9]+') THEN CASE type_name
            WHEN 'int' THEN try_cast(value_text AS INT)
            WHEN 'long' THEN try_cast(value_text AS BIGINT)
        END END AS number,
        type_name = 'boolean' AND value_text IN ('true', '1') AS is_true
    FROM property_rows
),
meta_facts AS (
    SELECT
        vertex_id, prop_key, value_text, term, entry, pair.prop_key AS meta_key,
        arg_max(pair, [prop_id, place]) AS last_pair
    FROM (SELECT *, unnest(meta) AS pair, generate_subscripts(meta, 1) AS place FROM property_rows)
    GROUP BY ALL
)
