-- with: table_names, encoded, table_graph
cards AS MATERIALIZED (
    SELECT
        vertex_id,
        coalesce(
            first(value_text ORDER BY number, value_text) FILTER (prop_key = 'name'), vertex_id
        ) AS caption,
        coalesce(min(number) FILTER (prop_key = 'karma'), 0) AS points
    FROM nodes LEFT JOIN facts USING (vertex_id)
    GROUP BY vertex_id
),
routes(person, contact, level, karma, route, visited, walks) AS (
    SELECT vertex_id, vertex_id, 0, 0::HUGEINT, caption, [vertex_id], 1::BIGINT
    FROM people JOIN cards USING (vertex_id)
    UNION ALL
    SELECT
        person, dst, level + 1, karma + points, route || ' > ' || caption,
        list_append(visited, dst), walks * parallel
    FROM routes JOIN links ON src = contact JOIN cards ON vertex_id = dst
    WHERE edge_label = 'reports_to' AND level < 3 AND NOT list_contains(visited, dst)
)
SELECT person, contact, level, karma::VARCHAR AS karma, route, sum(walks)::BIGINT AS walks
FROM routes
WHERE level > 0
GROUP BY ALL
