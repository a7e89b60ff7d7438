-- with: quads, as_stored, projection
SELECT id AS triple_id, name AS label, CASE
    WHEN s NOT IN (SELECT s FROM vertices WHERE in_main) THEN 'source_not_vertex'
    WHEN o IN (SELECT s FROM triples WHERE in_main AND p = 'rdfs:seeAlso') THEN 'target_not_vertex'
    WHEN o IN (SELECT s FROM vertices WHERE in_main) THEN 'wrong_mode'
    ELSE 'no_target'
END AS reason
FROM with_role ANTI JOIN edges USING (g, id)
WHERE in_main AND role = 'edge'
