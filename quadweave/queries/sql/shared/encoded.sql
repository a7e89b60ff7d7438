-- The stored forms of `plain_names` and `plain_values`.
encoded AS MATERIALIZED (
    SELECT DISTINCT
        name,
        replace(replace(replace(url_encode(name), '%20', '+'), '%2A', '*'), '~', '%7E') AS form,
        if(
            regexp_full_match(name, '(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}'),
            '<urn:uuid:' || name || '>',
            '<graph:vertexId:' || form || '>'
        ) AS vertex
    FROM plain_names
    WHERE name IS NOT NULL
),
value_terms AS MATERIALIZED (
    SELECT DISTINCT
        coalesce(value_type, 'string') AS type_name,
        value_text AS text,
        if(
            type_name = 'uuid',
            '<urn:uuid:' || text || '>',
            '"' || replace(replace(replace(replace(replace(
                text, '\', '\\'), '"', '\"'), chr(10), '\n'), chr(13), '\r'), chr(9), '\t')
            || '"' || if(type_name = 'string', '', '^^<xsd:' || type_name || '>')
        ) AS term
    FROM plain_values
    WHERE value_text IS NOT NULL
)
