-- A rebuild adds no rows, so these are the differences that the corrections make.
WITH later AS MATERIALIZED (SELECT COLUMNS(*)::VARCHAR FROM (${clean_fact_build})),
earlier AS MATERIALIZED (
    WITH claim_corrections AS (
        SELECT 0::BIGINT AS correction_id, 0::BIGINT AS raw_row_id, '' AS column_name,
            '' AS issue_type, '' AS corrected_value
        WHERE false
    )
    SELECT COLUMNS(*)::VARCHAR FROM (${clean_fact_build})
)
SELECT 'corrections' AS comparison, claim_id, column_name, 'changed' AS change_type, old_value,
    new_value
FROM (FROM earlier UNPIVOT INCLUDE NULLS (old_value FOR column_name IN (COLUMNS(* EXCLUDE claim_id))))
JOIN (FROM later UNPIVOT INCLUDE NULLS (new_value FOR column_name IN (COLUMNS(* EXCLUDE claim_id))))
    USING (claim_id, column_name)
WHERE old_value IS DISTINCT FROM new_value
UNION ALL
SELECT 'corrections', claim_id, 'All', 'added', NULL, NULL FROM later ANTI JOIN earlier USING (claim_id)
UNION ALL
SELECT 'corrections', claim_id, 'All', 'removed', NULL, NULL FROM earlier ANTI JOIN later USING (claim_id)
