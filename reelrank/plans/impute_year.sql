-- Every film's year; missing years take the unrounded mean of the known years.
WITH y AS (
  SELECT item_id,
         CASE WHEN length(release_date) >= 4 AND regexp_matches(right(release_date, 4), '^[0-9]{4}$')
              THEN CAST(right(release_date, 4) AS INTEGER) END AS year
  FROM films)
SELECT item_id, coalesce(CAST(year AS DOUBLE), (SELECT avg(year) FROM y)) AS year FROM y
