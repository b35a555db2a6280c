-- Five contiguous time-ordered test folds, each with its complementary training set.
WITH cur AS (
  SELECT user_id, item_id, rating, ts, received_at FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, item_id ORDER BY ts DESC, received_at DESC) AS rn
    FROM film_ratings
    WHERE rating IS NOT NULL AND rating >= 1 AND rating <= 5
      AND user_id IN (SELECT user_id FROM members)
      AND item_id IN (SELECT item_id FROM films))
  WHERE rn = 1),
seq AS (SELECT *, row_number() OVER (ORDER BY ts, user_id, item_id) AS s, count(*) OVER () AS n FROM cur),
tf AS (SELECT *, CAST(floor((s - 1) * 5 / n) + 1 AS INTEGER) AS test_fold FROM seq)
SELECT CAST(f.fold AS INTEGER) AS fold, CASE WHEN f.fold = tf.test_fold THEN 'test' ELSE 'train' END AS split,
       user_id, item_id, rating, ts
FROM tf, (SELECT unnest(range(1, 6)) AS fold) f
