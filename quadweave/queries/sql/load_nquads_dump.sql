-- with: dump_texts, tokens, statements
spelled AS (
    SELECT DISTINCT
        term,
        CASE
            WHEN term ^@ '<<' THEN 'triple' WHEN term ^@ '<' THEN 'iri' WHEN term ^@ '_'
                THEN 'bnode'
            ELSE 'literal'
        END AS kind,
        CASE kind
            WHEN 'iri' THEN term[2:-2]
            WHEN 'bnode' THEN term[3:]
            WHEN 'triple' THEN term
            ELSE coalesce(array_to_string([
                if(piece ^@ '\', translate(piece[2], 'nrt', chr(10) || chr(13) || chr(9)), piece)
                FOR piece IN regexp_extract_all(regexp_extract(term, '^"(.*)"', 1), '\\.|[^\\]+')
            ], ''), '')
        END AS text,
        if(kind = 'literal', split_part(term, '"', -1), NULL) AS suffix
    FROM (SELECT s AS term FROM statements UNION SELECT o FROM statements)
)
SELECT DISTINCT
    g, a.text AS s, a.kind AS s_kind, p[2:-2] AS p, b.text AS o, b.kind AS o_kind,
    CASE b.suffix[1] WHEN '' THEN 'xsd:string' WHEN '@'
        THEN 'rdf:langString' ELSE b.suffix[4:-2] END AS o_dt,
    if(b.suffix ^@ '@', b.suffix[2:], NULL) AS o_lang
FROM statements t JOIN spelled a ON a.term = t.s JOIN spelled b ON b.term = t.o
