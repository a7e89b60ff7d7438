-- Cuts each text into tokens, spells literals as term text, and gives each token a letter.
tokenised AS MATERIALIZED (
    SELECT
        text_id,
        array_to_string(list_transform(raw, lambda t: CASE
            WHEN regexp_full_match(t, '[ \t\r]+') THEN ' '
            WHEN t = '<<' THEN '('
            WHEN t = '>>' THEN ')'
            WHEN t = '.' THEN '.'
            WHEN length(t) = 1 THEN '?'
            WHEN t ^@ '<' THEN 'I'
            WHEN t ^@ '_' THEN 'B'
            ELSE 'L'
        END), '') AS shape,
        list_transform(
            list_filter(raw, lambda t: NOT regexp_full_match(t, '[ \t\r]+|<<|>>|\.')),
            lambda t: array_to_string(list_transform(
                regexp_extract_all(
                    regexp_replace(t, '"\^\^<xsd:string>$', '"'), '\\u.{4}|\\U.{8}|\\.|[^\\]+'),
                lambda piece: if(
                    regexp_matches(piece, '^\\[uU]'),
                    replace(replace(replace(replace(replace(
                        chr(('0x' || piece[3:])::INT),
                        '\', '\\'), '"', '\"'), chr(10), '\n'), chr(13), '\r'), chr(9), '\t'),
                    piece
                )
            ), '')
        ) AS terms
    FROM (
        SELECT text_id, regexp_extract_all(
            text,
            '(?s)[ \t\r]+|<[^ \t\r\n<>"\\]+>|<<|>>|_:[\w-]+'
            || '|"(?:[^"\\\r\n]|\\[\\"nrt]|\\u[0-9A-Fa-f]{4}|\\U[0-9A-Fa-f]{8})*"'
            || '(?:@[\w-]+|\^\^<[^ \t\r\n<>"\\]+>)?|.'
        ) AS raw
        FROM texts
    )
)
