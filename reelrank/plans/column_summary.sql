-- Per-measure summary statistics of the parsed pages.
WITH p AS (
  SELECT line_id, list_transform(string_split(line, chr(9)), lambda x: replace(x, '"', '')) AS f FROM page_lines),
ex AS (
  SELECT line_id, f[1] AS url, f[4] AS category,
         list_transform(f[5:26], lambda x: CASE WHEN x = '?' THEN CAST(0 AS DOUBLE) ELSE TRY_CAST(x AS DOUBLE) END) AS features,
         CAST(f[27] AS DOUBLE) AS label
  FROM p
  WHERE len(f) = 27 AND f[27] IN ('0', '1')
    AND list_aggregate(list_transform(f[5:26], lambda x: x = '?' OR regexp_matches(x, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')), 'bool_and')),
cells AS (SELECT unnest(features) AS x, unnest(range(22)) AS j FROM ex)
SELECT CAST(j AS INTEGER) AS idx, count(x) AS n, avg(x) AS mean, var_samp(x) AS variance,
       min(x) AS min_value, max(x) AS max_value, count(*) FILTER (WHERE x <> 0) AS num_nonzeros,
       sum(abs(x)) AS norm_l1, sqrt(sum(x * x)) AS norm_l2
FROM cells GROUP BY j
