-- with: quads, as_stored, projection
authors AS (SELECT s, o FROM edges WHERE in_catalog AND p = 'http://vocab.example/lib#author')
SELECT '<<' || a.o || ' <http://vocab.example/lib#coauthor> ' || b.o || '>>' AS edge_id,
    count(*) AS works
FROM authors a JOIN authors b ON a.s = b.s AND a.o < b.o
GROUP BY edge_id
