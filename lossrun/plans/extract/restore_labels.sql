SELECT raw_row_id, column_name, cell AS original_value, by_key AS restored_value
FROM (${label_cells})
WHERE NOT is_label AND column_name <> 'claim_status'
