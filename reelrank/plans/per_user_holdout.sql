-- Each member's ratings 1-10 (ua) and 11-20 (ub) held out under a global cap of 100,000.
WITH cur AS (
  SELECT user_id, item_id, rating, ts, received_at FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, item_id ORDER BY ts DESC, received_at DESC) AS rn
    FROM film_ratings
    WHERE rating IS NOT NULL AND rating >= 1 AND rating <= 5
      AND user_id IN (SELECT user_id FROM members)
      AND item_id IN (SELECT item_id FROM films))
  WHERE rn = 1),
num AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts, item_id) AS k FROM cur),
sets AS (SELECT * FROM (VALUES ('ua', 1, 10), ('ub', 11, 20)) AS t(holdout, lo, hi)),
cand AS (SELECT sets.holdout, num.user_id, num.item_id,
                row_number() OVER (PARTITION BY sets.holdout ORDER BY num.ts, num.user_id, num.item_id) AS g
         FROM num JOIN sets ON num.k BETWEEN sets.lo AND sets.hi),
test AS (SELECT holdout, user_id, item_id FROM cand WHERE g <= 100000)
SELECT sets.holdout, CASE WHEN test.user_id IS NULL THEN 'train' ELSE 'test' END AS split,
       cur.user_id, cur.item_id, cur.rating, cur.ts
FROM cur CROSS JOIN sets
LEFT JOIN test ON test.holdout = sets.holdout AND test.user_id = cur.user_id AND test.item_id = cur.item_id
