-- Multinomial naive Bayes with smoothing 1 on clipped measures.
WITH p AS (
  SELECT line_id, list_transform(string_split(line, chr(9)), lambda x: replace(x, '"', '')) AS f FROM page_lines),
ex AS (
  SELECT line_id, f[1] AS url, f[4] AS category,
         list_transform(f[5:26], lambda x: CASE WHEN x = '?' THEN CAST(0 AS DOUBLE) ELSE TRY_CAST(x AS DOUBLE) END) AS features,
         CAST(f[27] AS DOUBLE) AS label
  FROM p
  WHERE len(f) = 27 AND f[27] IN ('0', '1')
    AND list_aggregate(list_transform(f[5:26], lambda x: x = '?' OR regexp_matches(x, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')), 'bool_and')),
cl AS (SELECT line_id, label, list_transform(features, lambda x: greatest(x, CAST(0 AS DOUBLE))) AS features FROM ex),
cells AS (SELECT label, unnest(features) AS x, unnest(range(22)) AS j FROM cl),
s AS (SELECT label, j, sum(x) AS s_cj FROM cells GROUP BY label, j),
sc AS (SELECT label, sum(s_cj) AS s_c, count(*) AS d FROM s GROUP BY label),
nc AS (SELECT label, count(*) AS n_c FROM cl GROUP BY label),
nb AS (SELECT s.label, ln((any_value(nc.n_c) + 1.0) / ((SELECT count(*) FROM cl) + 2.0)) AS log_prior,
              list(ln((s.s_cj + 1.0) / (sc.s_c + sc.d * 1.0)) ORDER BY s.j) AS theta
       FROM s JOIN sc USING (label) JOIN nc USING (label) GROUP BY s.label)
SELECT label, CAST(log_prior AS DOUBLE) AS log_prior, CAST(theta AS DOUBLE[]) AS theta FROM nb
