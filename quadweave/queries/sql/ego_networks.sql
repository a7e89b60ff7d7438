-- with: quads, as_stored, projection, request_texts, encoded, asked
centres AS (SELECT DISTINCT vertex AS centre FROM asked),
main_edges AS MATERIALIZED (
    SELECT id AS edge_id, name AS label, s AS src, dst FROM edges WHERE in_main
),
circles AS MATERIALIZED (
    SELECT centre, centre AS member FROM centres
    UNION SELECT centre, dst FROM centres JOIN main_edges ON src = centre
    UNION SELECT centre, src FROM centres JOIN main_edges ON dst = centre
),
inside AS (
    SELECT a.centre, e.*
    FROM main_edges e
    JOIN circles a ON a.member = e.src
    JOIN circles b ON b.member = e.dst AND b.centre = a.centre
)
SELECT * FROM centres LEFT JOIN inside USING (centre)
