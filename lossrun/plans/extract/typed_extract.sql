-- The extract as delivered, with numbers and dates read strictly.
WITH cells AS (${extract_text}) SELECT * FROM (${typed_cells})
