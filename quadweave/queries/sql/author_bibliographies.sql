-- with: quads, as_stored, projection
related AS MATERIALIZED (
    SELECT DISTINCT s, p[26:] AS label, dst FROM edges
    WHERE in_catalog AND p ^@ 'http://vocab.example/lib#'
),
written AS (SELECT s AS work, dst AS author FROM related WHERE label = 'author'),
years AS (
    SELECT s AS work, min(try_cast(text AS INT)) AS year
    FROM props
    WHERE in_catalog AND p = 'http://vocab.example/lib#year' AND datatype = 'xsd:int'
        AND regexp_full_match(text, '[+-]?\d+')
    GROUP BY s
),
cited AS (
    SELECT w.work, w.author, count(*) AS n
    FROM written w
    JOIN related c ON c.label = 'cites' AND c.dst = w.work
    ANTI JOIN written own ON own.work = c.s AND own.author = w.author
    GROUP BY ALL
),
ranked AS (
    SELECT author, work, year, n, row_number() OVER (
        PARTITION BY author ORDER BY n DESC NULLS LAST, year DESC NULLS LAST, work
    ) AS place
    FROM written LEFT JOIN years USING (work) LEFT JOIN cited USING (work, author)
),
authors AS (
    SELECT s AS author FROM labelled WHERE in_catalog AND class = '<http://vocab.example/lib#Author>'
)
SELECT
    author,
    count(work) AS works,
    coalesce(sum(n), 0)::BIGINT AS citations,
    count(*) FILTER (n >= place) AS h_index,
    min(year) FILTER (place = 1) AS top_year,
    string_agg(work, ' ' ORDER BY place) AS bibliography
FROM authors LEFT JOIN ranked USING (author)
GROUP BY author
