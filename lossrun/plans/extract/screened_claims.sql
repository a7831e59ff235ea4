-- The corrected, typed rows that no entry removes, with whether each is first and passes the gate.
WITH patches AS (
    SELECT raw_row_id, map(list(column_name), list(if(text = '<blank>', '', text))) AS patch
    FROM (
        SELECT raw_row_id, column_name, arg_max(corrected_value, correction_id) AS text
        FROM claim_corrections
        GROUP BY ALL
    )
    GROUP BY raw_row_id
), cells AS (
    SELECT raw_row_id, coalesce(
        patch[alias(COLUMNS(* EXCLUDE (raw_row_id, patch)))], COLUMNS(* EXCLUDE (raw_row_id, patch))
    )
    FROM (SELECT * FROM (${extract_text}) LEFT JOIN patches USING (raw_row_id))
    WHERE raw_row_id NOT IN (
        SELECT raw_row_id FROM claim_corrections WHERE issue_type = 'Duplicate Row'
    )
)
SELECT
    *,
    raw_row_id = min(raw_row_id) OVER (PARTITION BY claim_id) AS is_first,
    coalesce(
        NOT (blank_claim_id OR blank_region OR blank_channel OR blank_claim_status)
            AND claim_type IN (SELECT claim_type FROM dim_claim_type)
            AND claim_amount > 0 AND report_date >= loss_date
            AND coalesce(settlement_date <= DATE '2026-08-31', true),
        false
    ) AS passes
FROM (${typed_cells})
