-- with: quads
SELECT s || ' <' || p || '> ' || o || if(g = '', '', ' <' || g || '>') || ' .' AS line FROM stored
