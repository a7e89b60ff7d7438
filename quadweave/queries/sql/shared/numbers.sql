-- The vertex properties of the main graph with the number that each holds, if it is a valid one.
numbers AS MATERIALIZED (
    SELECT s, key, datatype, CASE
        WHEN NOT regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|-?INF') THEN NULL
        WHEN datatype = 'xsd:double' THEN try_cast(text AS DOUBLE)
        WHEN datatype = 'xsd:float' THEN try_cast(text AS FLOAT)::DOUBLE
        WHEN regexp_matches(text, '[eEF]') THEN NULL
        WHEN datatype = 'xsd:decimal' THEN try_cast(text AS DOUBLE)
        WHEN '.' IN text THEN NULL
        WHEN datatype = 'xsd:integer' THEN try_cast(text AS DOUBLE)
        WHEN datatype = 'xsd:long' THEN try_cast(text AS BIGINT)::DOUBLE
        WHEN datatype = 'xsd:int' THEN try_cast(text AS INT)::DOUBLE
        WHEN datatype = 'xsd:short' THEN try_cast(text AS SMALLINT)::DOUBLE
        WHEN datatype = 'xsd:byte' THEN try_cast(text AS TINYINT)::DOUBLE
    END AS number
    FROM cells
)
