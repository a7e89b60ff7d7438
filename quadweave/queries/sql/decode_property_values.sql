-- with: quads, as_stored, projection
judged AS (
    SELECT *, CASE
        WHEN datatype = 'xsd:int' THEN
            if(regexp_full_match(text, '[+-]?\d+')
                AND try_cast(text AS INT) IS NOT NULL, 'int', 'invalid')
        WHEN datatype = 'xsd:long' THEN
            if(regexp_full_match(text, '[+-]?\d+')
                AND try_cast(text AS BIGINT) IS NOT NULL, 'long', 'invalid')
        WHEN datatype IN ('xsd:double', 'xsd:float') THEN
            if(regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|-?INF|NaN'),
                datatype[5:], 'invalid')
        WHEN datatype = 'xsd:boolean'
            THEN if(text IN ('true', 'false', '1', '0'), 'boolean', 'invalid')
        WHEN datatype = 'xsd:base64Binary' THEN
            if(regexp_full_match(text, '[A-Za-z0-9+/]*={0,2}')
                AND length(text) % 4 = 0, 'binary', 'invalid')
        WHEN value ^@ '<urn:uuid:' THEN 'uuid'
        ELSE 'string'
    END AS value_kind
    FROM props
    WHERE in_main
)
SELECT
    id AS property_id,
    value AS term,
    value_kind,
    CASE WHEN value_kind IN ('int', 'long') THEN text::BIGINT END AS long_value,
    CASE value_kind WHEN 'double' THEN text::DOUBLE WHEN 'float' THEN text::FLOAT::DOUBLE END
        AS double_value,
    CASE WHEN value_kind = 'boolean' THEN text IN ('true', '1') END AS boolean_value,
    CASE value_kind
        WHEN 'binary' THEN hex(from_base64(text))
        WHEN 'uuid' THEN lower(text[10:])
        WHEN 'string' THEN text
    END AS text_value
FROM judged
