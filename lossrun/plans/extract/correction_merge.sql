WITH entries AS (
    SELECT
        *,
        issue_type = 'Duplicate Row' AS removes,
        bool_or(issue_type = 'Duplicate Row') OVER (PARTITION BY raw_row_id) AS row_is_removed,
        max(correction_id) OVER same_cell AS last_id,
        arg_max(corrected_value, correction_id) OVER same_cell AS last_value
    FROM claim_corrections
    LEFT JOIN (${extract_cells}) USING (raw_row_id, column_name)
    LEFT JOIN (SELECT raw_row_id, true AS has_row FROM claims_raw) USING (raw_row_id)
    WINDOW same_cell AS (PARTITION BY raw_row_id, column_name)
)
SELECT
    correction_id, raw_row_id, column_name,
    CASE
        WHEN has_row IS NULL THEN 'no_row'
        WHEN removes THEN 'removed'
        WHEN row_is_removed THEN 'row_removed'
        WHEN cell IS NULL THEN 'no_column'
        WHEN correction_id < last_id THEN 'superseded'
        ELSE 'applied'
    END AS outcome,
    if(outcome IN ('applied', 'superseded'), cell, NULL) AS value_before,
    if(outcome IN ('applied', 'superseded'), if(last_value = '<blank>', '', last_value), NULL)
        AS value_after
FROM entries
