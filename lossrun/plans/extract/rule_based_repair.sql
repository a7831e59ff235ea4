WITH labels AS (
    SELECT
        raw_row_id,
        max(label) FILTER (column_name = 'region') AS region,
        max(label) FILTER (column_name = 'channel') AS channel,
        max(label) FILTER (column_name = 'claim_type') AS claim_type,
        max(label) FILTER (column_name = 'claim_status') AS claim_status,
        count(label) AS known,
        bool_or(label <> cell) AS changed
    FROM (SELECT *, coalesce(by_spelling, by_key) AS label FROM (${label_cells}))
    GROUP BY raw_row_id
), assessed AS (
    SELECT labels.*, claim_id, coalesce(
        known = 4 AND NOT blank_claim_id AND claim_amount > 0 AND report_date >= loss_date
            AND coalesce(settlement_date <= DATE '2026-08-31', true),
        false
    ) AS sound
    FROM labels JOIN (${typed_extract}) USING (raw_row_id)
)
SELECT raw_row_id, region, channel, claim_type, claim_status, CASE
    WHEN NOT sound THEN 'quarantined'
    WHEN raw_row_id > min(raw_row_id) OVER (PARTITION BY sound, claim_id) THEN 'duplicate'
    WHEN changed THEN 'repaired'
    ELSE 'clean'
END AS outcome
FROM assessed
