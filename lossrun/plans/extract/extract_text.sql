-- The extract with null cells as empty text.
SELECT raw_row_id, coalesce(COLUMNS(* EXCLUDE (raw_row_id)), '') FROM claims_raw
