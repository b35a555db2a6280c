-- Members per occupation as stored, least common first.
WITH c AS (SELECT occupation, count(DISTINCT user_id) AS n_users FROM members GROUP BY occupation)
SELECT occupation, n_users,
       CAST(row_number() OVER (ORDER BY n_users ASC, occupation ASC NULLS LAST) AS INTEGER) AS rank
FROM c
