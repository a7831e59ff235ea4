WITH RECURSIVE claims AS (
    SELECT
        if(is_current, 0, coalesce(total_incurred, 0)) AS earlier,
        if(is_current, coalesce(total_incurred, 0), 0) AS later,
        [
            {driver: 'channel', label: channel},
            {driver: 'claim_type', label: claim_type},
            {driver: 'product', label: product},
            {driver: 'region', label: region},
            {driver: 'severity_band', label: severity_band}
        ] AS members
    FROM (${comparable_claims})
), steps AS (
    SELECT [{driver: 'All', label: 'All'}] AS path, count(*) AS claims,
        coalesce(sum(earlier), 0) AS earlier, coalesce(sum(later), 0) AS later
    FROM claims
    UNION ALL (
        SELECT list_append(path, member), count(*), sum(c.earlier), sum(c.later)
        FROM steps
        JOIN (SELECT *, unnest(members) AS member FROM claims) AS c
            ON list_has_all(members, path[2:]) AND NOT list_contains(path, member)
        GROUP BY path, member
        ORDER BY sum(c.later) - sum(c.earlier) DESC, member
        LIMIT 1
    )
)
SELECT
    (len(path) - 1)::INTEGER AS depth, path[-1].driver AS driver, path[-1].label
        AS member_label, claims,
    earlier::DECIMAL(28, 2) AS incurred_prior,
    later::DECIMAL(28, 2) AS incurred_current,
    (later - earlier)::DECIMAL(28, 2) AS incurred_change
FROM steps
