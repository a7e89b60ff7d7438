-- Tokenise the dump lines.
texts AS (SELECT line_id AS text_id, line AS text FROM dump_lines)
