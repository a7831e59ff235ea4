-- Each category cell of the extract, with the label that its text means and that its key names.
WITH members AS (
    SELECT column_name, map(list(key), list(label)) AS by_keys
        FROM (${governed_labels}) GROUP BY ALL
), spellings AS (
    SELECT column_name, map(list(spelling), list(label)) AS by_spellings
    FROM (${label_spellings})
    WHERE spelling IS NOT NULL
    GROUP BY ALL
), category_cells AS (
    SELECT raw_row_id, unnest([
        {column_name: 'region', cell: region, key: region_key},
        {column_name: 'channel', cell: channel, key: channel_key},
        {column_name: 'claim_type', cell: claim_type, key: claim_type_key},
        {column_name: 'claim_status', cell: claim_status, key: status_key}
    ], recursive := true)
    FROM (${typed_extract})
)
SELECT
    raw_row_id, column_name, cell,
    lower(trim(cell, ${white_space})) AS spelling,
    coalesce(list_contains(map_values(by_keys), cell), false) AS is_label,
    by_spellings[spelling] AS by_spelling,
    by_keys[key] AS by_key
FROM category_cells LEFT JOIN (members JOIN spellings USING (column_name)) USING (column_name)
