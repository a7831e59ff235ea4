-- The losses of January to August in the current year and the one before.
SELECT *, year(loss_date) = 2026 AS is_current
FROM (${captioned_claims})
WHERE year(loss_date) IN (2025, 2026) AND month(loss_date) <= 8
