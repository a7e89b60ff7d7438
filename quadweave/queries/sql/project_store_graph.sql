-- with: quads, as_stored, projection, main_elements
SELECT * FROM main_elements
