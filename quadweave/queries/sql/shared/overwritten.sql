-- The net change that `writes` to single-valued keys make.
earlier AS (SELECT s, predicate AS p, o FROM triples WHERE g IN (SELECT g FROM writes)),
later AS (
    SELECT s, p, o
    FROM (SELECT *, NULL AS moment FROM earlier UNION ALL SELECT s, p, o, moment FROM writes
        WHERE is_set) t
    WHERE NOT EXISTS (
        FROM writes w
        WHERE w.s = t.s AND w.p = t.p
            AND (t.moment IS NULL OR w.moment > t.moment) AND (w.is_set OR w.o = t.o)
    )
    UNION
    SELECT p, '<rdfs:subPropertyOf>', role FROM writes WHERE is_set
),
net_change AS (
    SELECT 'insert' AS change, * FROM (FROM later EXCEPT FROM earlier)
    UNION ALL
    SELECT 'delete', * FROM (FROM earlier EXCEPT FROM later)
)
