-- The main graph by the plain names of its labels and keys.
hops AS MATERIALIZED (
    SELECT id, s, p[17:] AS label, dst, src_id, dst_id FROM edges WHERE in_main
        AND p ^@ 'graph:edgeLabel:'
),
members AS MATERIALIZED (
    SELECT s, vertex_id, class[20:-2] AS label
    FROM labelled
    WHERE in_main AND class ^@ '<graph:vertexLabel:'
),
cells AS MATERIALIZED (
    SELECT s, p[22:] AS key, datatype, if(value ^@ '<urn:uuid:', text[10:], text) AS text
    FROM props
    WHERE in_main AND p ^@ 'graph:vertexProperty:'
),
latencies AS MATERIALIZED (
    SELECT s AS id, try_cast(text AS DOUBLE) AS latency
    FROM edge_props
    WHERE in_main AND p = 'graph:edgeProperty:latency' AND datatype = 'xsd:double'
        AND regexp_full_match(text, '[0-9eE.+-]+') AND isfinite(latency)
),
hosted AS (
    SELECT
        a.s AS account, a.dst AS device, b.dst AS site, a.src_id AS account_id,
        a.dst_id AS device_id, b.dst_id AS site_id
    FROM hops a JOIN hops b ON b.s = a.dst
    WHERE a.label = 'owns' AND b.label = 'hosted_at'
        AND a.s IN (SELECT s FROM members WHERE label = 'account')
)
