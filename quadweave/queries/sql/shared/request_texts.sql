-- What the read requests give to tokenise and to encode.
texts AS (
    SELECT request_id AS text_id, element_id AS text
    FROM lookups
    WHERE element_kind IN ('edge', 'property')
),
plain_names AS (SELECT unnest(list_concat([element_id], edge_labels, prop_keys)) AS name
    FROM lookups),
plain_values AS (FROM lookups)
