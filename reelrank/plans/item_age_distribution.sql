-- Films per age (1998 minus the imputed year), ranked by ascending age.
WITH y AS (
  SELECT CASE WHEN length(release_date) >= 4 AND regexp_matches(right(release_date, 4), '^[0-9]{4}$')
              THEN CAST(right(release_date, 4) AS INTEGER) END AS year
  FROM films),
a AS (
  SELECT CAST(1998 AS DOUBLE) - coalesce(CAST(year AS DOUBLE), (SELECT avg(year) FROM y)) AS age FROM y),
c AS (SELECT age, count(*) AS n_films FROM a GROUP BY age)
SELECT age, n_films, CAST(row_number() OVER (ORDER BY age ASC NULLS LAST) AS INTEGER) AS rank FROM c
