-- One-hot category block followed by the 22 measures.
WITH p AS (
  SELECT line_id, list_transform(string_split(line, chr(9)), lambda x: replace(x, '"', '')) AS f FROM page_lines),
ex AS (
  SELECT line_id, f[1] AS url, f[4] AS category,
         list_transform(f[5:26], lambda x: CASE WHEN x = '?' THEN CAST(0 AS DOUBLE) ELSE TRY_CAST(x AS DOUBLE) END) AS features,
         CAST(f[27] AS DOUBLE) AS label
  FROM p
  WHERE len(f) = 27 AND f[27] IN ('0', '1')
    AND list_aggregate(list_transform(f[5:26], lambda x: x = '?' OR regexp_matches(x, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')), 'bool_and')),
cats AS (SELECT category, CAST(row_number() OVER (ORDER BY category) - 1 AS INTEGER) AS idx
         FROM (SELECT DISTINCT category FROM ex)),
k AS (SELECT count(*) AS k FROM cats),
asm AS (
  SELECT ex.line_id, ex.label,
         list_concat(list_transform(range((SELECT k FROM k)), lambda i: CASE WHEN i = cats.idx THEN CAST(1 AS DOUBLE) ELSE CAST(0 AS DOUBLE) END),
                     ex.features) AS features
  FROM ex JOIN cats USING (category))
SELECT line_id, label, features FROM asm
