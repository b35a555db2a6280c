-- Member 789's current ratings, best first, with titles.
WITH cur AS (
  SELECT user_id, item_id, rating, ts, received_at FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, item_id ORDER BY ts DESC, received_at DESC) AS rn
    FROM film_ratings
    WHERE rating IS NOT NULL AND rating >= 1 AND rating <= 5
      AND user_id IN (SELECT user_id FROM members)
      AND item_id IN (SELECT item_id FROM films))
  WHERE rn = 1)
SELECT CAST(row_number() OVER (ORDER BY c.rating DESC, c.item_id ASC) AS INTEGER) AS rank,
       c.item_id, f.title, c.rating, c.ts
FROM cur c LEFT JOIN films f ON f.item_id = c.item_id
WHERE c.user_id = 789
