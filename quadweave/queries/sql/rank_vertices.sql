-- with: table_names, encoded, table_graph
measured AS (
    SELECT
        vertex_id AS package_id,
        (SELECT max(number) FROM facts f WHERE f.vertex_id = p.vertex_id AND prop_key = 'downloads')
            AS downloads,
        (SELECT count(*) FROM links WHERE edge_label = 'maintains' AND dst = p.vertex_id)
            AS maintainers
    FROM packages p
)
SELECT
    package_id, row_number() OVER (ORDER BY downloads DESC NULLS LAST, package_id) AS place,
    (place + 99) // 100 AS page, downloads, maintainers,
    downloads / nullif(maintainers, 0) AS per_maintainer
FROM measured
