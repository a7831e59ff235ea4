WITH confirmed AS (
    SELECT raw_row_id, count(*) AS issues
    FROM (${extract_validation}) JOIN claim_corrections USING (correction_id)
    WHERE confirmed
    GROUP BY raw_row_id
)
SELECT
    if(delivered.blank_ingestion_batch, '(Blank)', delivered.ingestion_batch) AS ingestion_batch,
    count(*) AS raw_rows,
    count(*) FILTER (is_first IS NULL) AS listed_duplicates,
    count(*) FILTER (NOT is_first) AS other_duplicates,
    count(*) FILTER (is_first AND NOT passes) AS held_back,
    count(*) FILTER (is_first AND passes) AS published,
    coalesce(sum(issues), 0)::BIGINT AS confirmed_issues,
    (sum(screened.total_incurred) FILTER (is_first AND passes))::DECIMAL(28, 2) AS total_incurred
FROM (${typed_extract}) AS delivered
LEFT JOIN (${screened_claims}) AS screened USING (raw_row_id)
LEFT JOIN confirmed USING (raw_row_id)
GROUP BY 1
