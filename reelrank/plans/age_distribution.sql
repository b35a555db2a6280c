-- Members per age, ascending by age with the null age last.
WITH c AS (SELECT age, count(DISTINCT user_id) AS n_users FROM members GROUP BY age)
SELECT age, n_users, CAST(row_number() OVER (ORDER BY age ASC NULLS LAST) AS INTEGER) AS rank FROM c
