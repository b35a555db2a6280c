-- Each distinct rating event once.
SELECT DISTINCT user_id, item_id, rating, ts, received_at AT TIME ZONE 'UTC' AS received_at FROM film_ratings
