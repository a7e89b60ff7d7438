-- Each quad once, as term text, with the stored text and the datatype of its object.
stored AS MATERIALIZED (
    SELECT DISTINCT
        coalesce(g, '') AS g,
        CASE s_kind WHEN 'iri' THEN '<' || s || '>' WHEN 'bnode' THEN '_:' || s ELSE s END AS s,
        p,
        CASE o_kind
            WHEN 'iri' THEN '<' || o || '>'
            WHEN 'bnode' THEN '_:' || o
            WHEN 'literal' THEN '"'
                || replace(replace(replace(replace(replace(
                    o, '\', '\\'), '"', '\"'), chr(10), '\n'), chr(13), '\r'), chr(9), '\t')
                || '"' || coalesce('@' || o_lang, '^^<' || nullif(o_dt, 'xsd:string') || '>', '')
            ELSE o
        END AS o,
        quads.o AS text,
        CASE
            WHEN o_kind <> 'literal' THEN o_kind
            WHEN o_lang IS NOT NULL THEN 'rdf:langString'
            ELSE coalesce(o_dt, 'xsd:string')
        END AS datatype
    FROM quads
)
