-- with: quads, as_stored, projection
held AS (
    SELECT DISTINCT s, name AS prop_key, value, text, datatype
    FROM props
    WHERE in_main AND p = 'graph:vertexProperty:' || name
        AND name IN ('model', 'cores', 'memory', 'active')
),
maps AS (
    SELECT s, list([prop_key, value] ORDER BY prop_key, value) AS entries
    FROM vertices LEFT JOIN held USING (s)
    WHERE in_main
    GROUP BY s
),
ranked AS (
    SELECT
        row_number() OVER (ORDER BY count(*) DESC, min(s)) AS place,
        count(*) AS vertices,
        min(s) AS first_vertex
    FROM maps
    GROUP BY entries
)
SELECT
    ranked.*,
    prop_key,
    value,
    CASE WHEN regexp_full_match(text, '[+-]?\d+') THEN CASE datatype
        WHEN 'xsd:int' THEN try_cast(text AS INT)
        WHEN 'xsd:long' THEN try_cast(text AS BIGINT)
    END END AS long_value,
    CASE
        WHEN datatype = 'xsd:double'
            AND regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|-?INF|NaN')
        THEN text::DOUBLE
    END AS double_value,
    CASE
        WHEN datatype = 'xsd:boolean' AND text IN ('true', 'false', '1', '0')
        THEN text IN ('true', '1')
    END AS boolean_value
FROM ranked LEFT JOIN held ON s = first_vertex
