-- Deliveries per data-quality reason: repeats, invalid values, unknown ids, superseded, current.
WITH d AS (
  SELECT user_id, item_id, rating, ts, received_at, count(*) AS copies FROM film_ratings GROUP BY ALL),
f AS (
  SELECT d.*,
         CASE WHEN rating IS NULL THEN 'null_rating'
              WHEN rating < 1 OR rating > 5 THEN 'out_of_range'
              WHEN user_id NOT IN (SELECT user_id FROM members) THEN 'unknown_user'
              WHEN item_id NOT IN (SELECT item_id FROM films) THEN 'unknown_film' END AS reason
  FROM d),
v AS (SELECT *, row_number() OVER (PARTITION BY user_id, item_id ORDER BY ts DESC, received_at DESC) AS rn
      FROM f WHERE reason IS NULL),
all_ AS (
  SELECT 'repeat' AS reason, copies - 1 AS n FROM d
  UNION ALL SELECT reason, 1 FROM f WHERE reason IS NOT NULL
  UNION ALL SELECT CASE WHEN rn = 1 THEN 'current' ELSE 'superseded' END, 1 FROM v)
SELECT reason, CAST(sum(n) AS BIGINT) AS n_rows FROM all_ GROUP BY reason HAVING sum(n) > 0
