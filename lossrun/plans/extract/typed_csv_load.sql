WITH typed AS (
    SELECT COLUMNS(lambda name: name IN (
        'raw_row_id', 'claim_id', 'policy_id', 'claim_complexity', 'ingestion_batch'
    ) OR regexp_matches(name, '_(date|key|amount|incurred|score|flag|days|count|months)$'))
    FROM (${typed_extract})
), nulls AS (
    UNPIVOT (SELECT raw_row_id, COLUMNS(* EXCLUDE (raw_row_id)) IS NULL FROM typed)
    ON COLUMNS(* EXCLUDE (raw_row_id)) INTO NAME column_name VALUE is_null
), lost AS (
    SELECT raw_row_id, count(*) FILTER (is_null AND trim(cell, ${white_space}) <> '') AS cells
    FROM nulls JOIN (${extract_cells}) USING (raw_row_id, column_name)
    GROUP BY raw_row_id
)
SELECT typed.*, lost.cells::INTEGER AS unreadable_cells FROM typed JOIN lost USING (raw_row_id)
