-- The member that each stripped, lower-case spelling means.
SELECT column_name, spelling, min(key) AS key, arg_min(label, key) AS label
FROM (
    SELECT *, unnest([
        lower(trim(label, ${white_space})),
        CASE label
            WHEN 'KirraVale-Tessock' THEN 'kvt'
            WHEN 'North Quill' THEN 'north-quill'
            WHEN 'Awaiting Documents' THEN 'awaiting docs'
        END
    ]) AS spelling
    FROM (${governed_labels})
)
GROUP BY column_name, spelling
