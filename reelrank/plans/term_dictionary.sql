-- Distinct title terms indexed from zero in ascending code-point order.
WITH c AS (SELECT rtrim(regexp_replace(title, '\([A-Za-z0-9_]+\)', '', 'g'), ' ') AS t FROM films),
terms AS (SELECT DISTINCT unnest(string_split(t, ' ')) AS term FROM c WHERE t IS NOT NULL AND t <> '')
SELECT term, CAST(row_number() OVER (ORDER BY term) - 1 AS BIGINT) AS term_idx FROM terms
