-- Each claim once under its region's caption and once under that of the whole portfolio.
SELECT * REPLACE (unnest([region, 'All']) AS region) FROM (${captioned_claims})
