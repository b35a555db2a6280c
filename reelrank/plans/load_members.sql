-- Distinct member rows that have an age, values as stored.
SELECT DISTINCT user_id, age, gender, occupation, zip FROM members WHERE age IS NOT NULL
