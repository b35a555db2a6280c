-- Dense code-point-ordered dictionaries of page categories and member occupations.
WITH p AS (
  SELECT line_id, list_transform(string_split(line, chr(9)), lambda x: replace(x, '"', '')) AS f FROM page_lines),
ex AS (
  SELECT line_id, f[1] AS url, f[4] AS category,
         list_transform(f[5:26], lambda x: CASE WHEN x = '?' THEN CAST(0 AS DOUBLE) ELSE TRY_CAST(x AS DOUBLE) END) AS features,
         CAST(f[27] AS DOUBLE) AS label
  FROM p
  WHERE len(f) = 27 AND f[27] IN ('0', '1')
    AND list_aggregate(list_transform(f[5:26], lambda x: x = '?' OR regexp_matches(x, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')), 'bool_and'))
SELECT 'page_category' AS source, category AS value, CAST(row_number() OVER (ORDER BY category) - 1 AS INTEGER) AS idx
FROM (SELECT DISTINCT category FROM ex)
UNION ALL
SELECT 'occupation' AS source, occupation AS value, CAST(row_number() OVER (ORDER BY occupation) - 1 AS INTEGER) AS idx
FROM (SELECT DISTINCT occupation FROM members WHERE occupation IS NOT NULL)
