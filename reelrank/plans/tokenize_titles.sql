-- Cleaned titles, trailing spaces removed, split on each single space.
WITH c AS (SELECT item_id, rtrim(regexp_replace(title, '\([A-Za-z0-9_]+\)', '', 'g'), ' ') AS t FROM films)
SELECT item_id,
       CASE WHEN t IS NULL OR t = '' THEN CAST([] AS VARCHAR[]) ELSE string_split(t, ' ') END AS terms
FROM c
