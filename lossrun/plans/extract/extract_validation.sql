WITH suspects AS (SELECT * FROM claim_corrections)
SELECT
    correction_id, claim_id, issue_type, severity, confirmed,
    if(confirmed, printf('DQ-%05d', count(*) FILTER (confirmed) OVER (ORDER BY correction_id)),
        NULL)
        AS issue_id
FROM (${cell_defects})
