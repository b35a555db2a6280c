-- Title term vectors at unit length: weight 1 / sqrt(distinct terms of the film).
WITH c AS (SELECT item_id, rtrim(regexp_replace(title, '\([A-Za-z0-9_]+\)', '', 'g'), ' ') AS t FROM films),
ft AS (SELECT DISTINCT item_id, unnest(string_split(t, ' ')) AS term FROM c WHERE t IS NOT NULL AND t <> ''),
d AS (SELECT term, CAST(row_number() OVER (ORDER BY term) - 1 AS BIGINT) AS term_idx FROM (SELECT DISTINCT term FROM ft))
SELECT item_id, term_idx, 1.0 / sqrt(CAST(count(*) OVER (PARTITION BY item_id) AS DOUBLE)) AS weight
FROM ft JOIN d USING (term)
