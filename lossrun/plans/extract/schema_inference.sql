WITH counted AS (
    SELECT
        column_name,
        count(*) FILTER (cell = '') AS blank_cells,
        count(*) FILTER (
            regexp_full_match(cell, '[+-]?[0-9]+') AND TRY_CAST(cell AS BIGINT) IS NOT NULL
        ) AS integer_cells,
        count(*) FILTER (regexp_full_match(cell, '[+-]?[0-9]+(\.[0-9]+)?')) AS number_cells,
        count(*) FILTER (lower(cell) IN ('true', 'false')) AS boolean_cells,
        count(*) FILTER (cell <> '') AS filled
    FROM (SELECT column_name FROM (DESCRIBE claims_raw) WHERE column_type = 'VARCHAR')
    LEFT JOIN (SELECT column_name, trim(cell, ${white_space}) AS cell FROM (${extract_cells}))
        USING (column_name)
    GROUP BY column_name
)
SELECT
    column_name, blank_cells, integer_cells, number_cells, filled - number_cells AS other_cells,
    CASE filled
        WHEN 0 THEN 'string'
        WHEN integer_cells THEN 'int64'
        WHEN number_cells THEN 'double'
        WHEN boolean_cells THEN 'boolean'
        ELSE 'string'
    END AS inferred_type,
    CASE
        WHEN suffix(column_name, '_date') THEN 'dateTime'
        WHEN suffix(column_name, '_amount') OR column_name = 'total_incurred' THEN 'decimal'
        WHEN column_name IN ('fraud_risk_score', 'settlement_days') THEN 'double'
        ELSE inferred_type
    END AS model_type
FROM counted
