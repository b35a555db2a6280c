-- The current-ratings table: latest valid delivery per member and film.
WITH cur AS (
  SELECT user_id, item_id, rating, ts, received_at FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, item_id ORDER BY ts DESC, received_at DESC) AS rn
    FROM film_ratings
    WHERE rating IS NOT NULL AND rating >= 1 AND rating <= 5
      AND user_id IN (SELECT user_id FROM members)
      AND item_id IN (SELECT item_id FROM films))
  WHERE rn = 1)
SELECT user_id, item_id, rating, ts, to_timestamp(ts) AT TIME ZONE 'UTC' AS rated_at,
       received_at AT TIME ZONE 'UTC' AS received_at
FROM cur
