-- Films whose release year is the last four characters of release_date, all ASCII digits.
SELECT item_id, CAST(right(release_date, 4) AS INTEGER) AS release_year
FROM films
WHERE length(release_date) >= 4 AND regexp_matches(right(release_date, 4), '^[0-9]{4}$')
