-- Every member's ten best-rated current films.
WITH cur AS (
  SELECT user_id, item_id, rating, ts, received_at FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, item_id ORDER BY ts DESC, received_at DESC) AS rn
    FROM film_ratings
    WHERE rating IS NOT NULL AND rating >= 1 AND rating <= 5
      AND user_id IN (SELECT user_id FROM members)
      AND item_id IN (SELECT item_id FROM films))
  WHERE rn = 1), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY rating DESC, item_id) AS rank FROM cur)
SELECT user_id, rank::INT AS rank, item_id, title, rating
FROM ranked LEFT JOIN films USING (item_id) WHERE rank <= 10
