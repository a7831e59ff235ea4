WITH candidates AS (${typed_extract}) SELECT * FROM (${fact_row_violations})
