-- Encode the decoded names of the main graph again.
plain_names AS (SELECT name FROM names WHERE g = 'http://graphs.example/main'),
plain_values AS (SELECT '' AS value_type, '' AS value_text LIMIT 0)
