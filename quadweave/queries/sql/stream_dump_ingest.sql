-- with: dump_texts, tokens, statements
SELECT g, s, p, o, min(landed_at) AS first_landed_at, count(*) AS deliveries
FROM statements JOIN dump_lines USING (line_id)
GROUP BY ALL
