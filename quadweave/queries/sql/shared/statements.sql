-- The token sequences that are statements.
statements AS MATERIALIZED (
    SELECT
        text_id AS line_id,
        if(trim(shape) ^@ '(', 3, 1) AS s_size,
        if(regexp_matches(shape, 'I \('), 3, 1) AS o_size,
        terms[s_size + o_size + 2][2:-2] AS g,
        if(s_size = 3, '<<' || array_to_string(terms[1:3], ' ') || '>>', terms[1]) AS s,
        terms[s_size + 1] AS p,
        if(
            o_size = 3,
            '<<' || array_to_string(terms[s_size + 2:s_size + 4], ' ') || '>>',
            terms[s_size + 2]
        ) AS o
    FROM tokenised
    WHERE regexp_full_match(
        regexp_replace(shape, '\( ?[IB] I [IBL] ?\)', 'Q', 'g'), ' ?[IBQ] I [IBLQ]( I)? ?\. ?')
)
