-- with: quads, as_stored, projection, judged_calls, encoded, calls, meta_property_writes, overwritten
SELECT * FROM net_change
