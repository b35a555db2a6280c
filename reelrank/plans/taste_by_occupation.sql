-- Members, ratings and mean rating of each genre by occupation.
WITH cur AS (
  SELECT user_id, item_id, rating, ts, received_at FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, item_id ORDER BY ts DESC, received_at DESC) AS rn
    FROM film_ratings
    WHERE rating IS NOT NULL AND rating >= 1 AND rating <= 5
      AND user_id IN (SELECT user_id FROM members)
      AND item_id IN (SELECT item_id FROM films))
  WHERE rn = 1), jobs AS (
  SELECT DISTINCT user_id, o.occupation
  FROM members m LEFT JOIN (SELECT DISTINCT occupation FROM occupations) o ON lower(trim(m.occupation)) = o.occupation),
film_genres AS (
  SELECT item_id, genre FROM films JOIN genres ON genre_flags[genre_id + 1] = 1)
SELECT occupation, genre, count(DISTINCT user_id) AS n_members, count(*) AS n_ratings, avg(rating) AS mean_rating
FROM cur JOIN jobs USING (user_id) JOIN film_genres USING (item_id) GROUP BY ALL
