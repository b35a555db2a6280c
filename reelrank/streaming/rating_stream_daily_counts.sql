-- Per-film daily counts and means of in-range, on-time (within 48 hours) distinct events.
WITH d AS (SELECT DISTINCT user_id, item_id, rating, ts, received_at FROM film_ratings
           WHERE rating IS NOT NULL AND rating >= 1 AND rating <= 5),
ok AS (SELECT * FROM d WHERE received_at <= to_timestamp(ts) + INTERVAL 48 HOUR)
SELECT item_id, CAST(to_timestamp(ts) AS DATE) AS day, count(*) AS n_ratings, avg(rating) AS mean_rating
FROM ok GROUP BY 1, 2
