SELECT DISTINCT message_id, finding, claim_id
FROM (
    SELECT message_id, claim_id, unnest([
        if(note ILIKE '%Brindlewock Mutual%' OR note ILIKE '%Oxcombe & Thrale%', 'deny_term', NULL),
        if(regexp_matches(note, '\b[A-Z0-9._%+-]+@[A-Z0-9.-]+\.[A-Z]{2,}\b', 'i'), 'email', NULL),
        if(regexp_matches(note, '[A-Z]:\\Users\\[^\\\s]+', 'i'), 'user_path', NULL),
        if(
            regexp_matches(note, '(ghp_|sk-)[A-Za-z0-9]{20,}|github_pat_[A-Za-z0-9_]{20,}'),
            'credential', NULL
        )
    ]) AS finding
    FROM claim_feed
)
WHERE finding IS NOT NULL
