-- The rows of `cells`, an extract without nulls, with numbers and dates read strictly.
WITH stripped AS (
    SELECT raw_row_id, trim(COLUMNS(* EXCLUDE (raw_row_id)), ${white_space}) FROM cells
), readings AS (
    SELECT
        raw_row_id,
        try_strptime(
            regexp_extract(
                regexp_replace(COLUMNS('_date$'), '^0000', ''), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$'
            ),
            '%Y-%m-%d'
        )::DATE,
        TRY_CAST(regexp_extract(
            COLUMNS('^(product|region|claim_type|handler|channel|supplier|status)_key$'),
            '^([+-]?[0-9]+)(\.0+)?$', 1
        ) AS BIGINT),
        TRY_CAST(regexp_extract(
            COLUMNS('^(severity_key|risk_key)$|_(flag|days|count|months)$'),
            '^([+-]?[0-9]+)(\.0+)?$', 1
        ) AS INTEGER),
        TRY_CAST(regexp_extract(
            COLUMNS('_amount$|^total_incurred$'), '^[+-]?[0-9]+(\.[0-9]+)?$'
        ) AS DECIMAL(18, 2)),
        TRY_CAST(regexp_extract(fraud_risk_score, '^[+-]?[0-9]+(\.[0-9]+)?$') AS DECIMAL(5, 2))
            AS fraud_risk_score,
        COLUMNS('^(claim_id|policy_id|claim_complexity|ingestion_batch|region|channel|claim_status)$')
            = '' AS 'blank_\1'
    FROM stripped
)
SELECT
    readings.*, claim_id, policy_id, claim_complexity, ingestion_batch, review_priority,
    region, channel, claim_type, claim_status
FROM readings JOIN cells USING (raw_row_id)
