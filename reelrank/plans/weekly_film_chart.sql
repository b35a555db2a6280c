-- The ten most-rated films of every week, with their place in the week before.
WITH events AS (
  SELECT DISTINCT user_id, item_id, ts FROM film_ratings
  WHERE rating BETWEEN 1 AND 5 AND user_id IN (SELECT user_id FROM members) AND item_id IN (SELECT item_id FROM films)),
counts AS (
  SELECT date_trunc('week', make_timestamp(ts * 1000000))::DATE AS week_start, item_id, count(*) AS n_ratings
  FROM events GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY week_start ORDER BY n_ratings DESC, item_id) AS rank FROM counts)
SELECT r.week_start, r.rank::INT AS rank, r.item_id, f.title, r.n_ratings, b.rank::INT AS previous_rank
FROM ranked r LEFT JOIN ranked b ON b.item_id = r.item_id AND b.week_start = r.week_start - 7
LEFT JOIN films f ON f.item_id = r.item_id WHERE r.rank <= 10
