-- The requests for vertices of the main graph that exist.
asked AS MATERIALIZED (
    SELECT request_id, e.vertex
    FROM lookups l JOIN encoded e ON e.name = l.element_id
    WHERE element_kind = 'vertex' AND l.g = 'http://graphs.example/main'
        AND e.vertex IN (SELECT s FROM vertices WHERE in_main)
)
