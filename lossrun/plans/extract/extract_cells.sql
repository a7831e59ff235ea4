-- One row for each cell of the extract.
UNPIVOT (${extract_text}) ON COLUMNS(* EXCLUDE (raw_row_id)) INTO NAME column_name VALUE cell
