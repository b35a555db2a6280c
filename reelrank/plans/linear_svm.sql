-- Hinge-loss weights on the raw measures after ten steps with L2 0.01.
WITH p AS (
  SELECT line_id, list_transform(string_split(line, chr(9)), lambda x: replace(x, '"', '')) AS f FROM page_lines),
ex AS (
  SELECT line_id, f[1] AS url, f[4] AS category,
         list_transform(f[5:26], lambda x: CASE WHEN x = '?' THEN CAST(0 AS DOUBLE) ELSE TRY_CAST(x AS DOUBLE) END) AS features,
         CAST(f[27] AS DOUBLE) AS label
  FROM p
  WHERE len(f) = 27 AND f[27] IN ('0', '1')
    AND list_aggregate(list_transform(f[5:26], lambda x: x = '?' OR regexp_matches(x, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')), 'bool_and')),
sw_w0 AS (SELECT list_transform(range((SELECT max(len(features)) FROM ex)), lambda i: CAST(0 AS DOUBLE)) AS w, false AS done),
sw_g1 AS (
  SELECT j, avg(c * x) AS g FROM (
    SELECT (CASE WHEN (ex.label * 2 - 1) * list_reduce(list_transform(list_zip(sw_w0.w, ex.features), lambda p: p[1] * p[2]), lambda a, b: a + b) < 1 THEN -(ex.label * 2 - 1) ELSE CAST(0 AS DOUBLE) END) AS c, unnest(ex.features) AS x, unnest(range(len(ex.features))) AS j
    FROM ex, sw_w0) GROUP BY j),
sw_n1 AS (
  SELECT list(w * (1 - 0.01 * (1 / sqrt(1))) - (1 / sqrt(1)) * g ORDER BY j) AS w
  FROM (SELECT unnest(w) AS w, unnest(range(len(w))) AS j FROM sw_w0) JOIN sw_g1 USING (j)),
sw_w1 AS (
  SELECT CASE WHEN o.done THEN o.w ELSE n.w END AS w,
         o.done OR sqrt(list_sum(list_transform(list_zip(n.w, o.w), lambda p: (p[1] - p[2]) * (p[1] - p[2]))))
                    < 0.001 * greatest(sqrt(list_sum(list_transform(n.w, lambda v: v * v))), 1) AS done
  FROM sw_w0 o, sw_n1 n),
sw_g2 AS (
  SELECT j, avg(c * x) AS g FROM (
    SELECT (CASE WHEN (ex.label * 2 - 1) * list_reduce(list_transform(list_zip(sw_w1.w, ex.features), lambda p: p[1] * p[2]), lambda a, b: a + b) < 1 THEN -(ex.label * 2 - 1) ELSE CAST(0 AS DOUBLE) END) AS c, unnest(ex.features) AS x, unnest(range(len(ex.features))) AS j
    FROM ex, sw_w1) GROUP BY j),
sw_n2 AS (
  SELECT list(w * (1 - 0.01 * (1 / sqrt(2))) - (1 / sqrt(2)) * g ORDER BY j) AS w
  FROM (SELECT unnest(w) AS w, unnest(range(len(w))) AS j FROM sw_w1) JOIN sw_g2 USING (j)),
sw_w2 AS (
  SELECT CASE WHEN o.done THEN o.w ELSE n.w END AS w,
         o.done OR sqrt(list_sum(list_transform(list_zip(n.w, o.w), lambda p: (p[1] - p[2]) * (p[1] - p[2]))))
                    < 0.001 * greatest(sqrt(list_sum(list_transform(n.w, lambda v: v * v))), 1) AS done
  FROM sw_w1 o, sw_n2 n),
sw_g3 AS (
  SELECT j, avg(c * x) AS g FROM (
    SELECT (CASE WHEN (ex.label * 2 - 1) * list_reduce(list_transform(list_zip(sw_w2.w, ex.features), lambda p: p[1] * p[2]), lambda a, b: a + b) < 1 THEN -(ex.label * 2 - 1) ELSE CAST(0 AS DOUBLE) END) AS c, unnest(ex.features) AS x, unnest(range(len(ex.features))) AS j
    FROM ex, sw_w2) GROUP BY j),
sw_n3 AS (
  SELECT list(w * (1 - 0.01 * (1 / sqrt(3))) - (1 / sqrt(3)) * g ORDER BY j) AS w
  FROM (SELECT unnest(w) AS w, unnest(range(len(w))) AS j FROM sw_w2) JOIN sw_g3 USING (j)),
sw_w3 AS (
  SELECT CASE WHEN o.done THEN o.w ELSE n.w END AS w,
         o.done OR sqrt(list_sum(list_transform(list_zip(n.w, o.w), lambda p: (p[1] - p[2]) * (p[1] - p[2]))))
                    < 0.001 * greatest(sqrt(list_sum(list_transform(n.w, lambda v: v * v))), 1) AS done
  FROM sw_w2 o, sw_n3 n),
sw_g4 AS (
  SELECT j, avg(c * x) AS g FROM (
    SELECT (CASE WHEN (ex.label * 2 - 1) * list_reduce(list_transform(list_zip(sw_w3.w, ex.features), lambda p: p[1] * p[2]), lambda a, b: a + b) < 1 THEN -(ex.label * 2 - 1) ELSE CAST(0 AS DOUBLE) END) AS c, unnest(ex.features) AS x, unnest(range(len(ex.features))) AS j
    FROM ex, sw_w3) GROUP BY j),
sw_n4 AS (
  SELECT list(w * (1 - 0.01 * (1 / sqrt(4))) - (1 / sqrt(4)) * g ORDER BY j) AS w
  FROM (SELECT unnest(w) AS w, unnest(range(len(w))) AS j FROM sw_w3) JOIN sw_g4 USING (j)),
sw_w4 AS (
  SELECT CASE WHEN o.done THEN o.w ELSE n.w END AS w,
         o.done OR sqrt(list_sum(list_transform(list_zip(n.w, o.w), lambda p: (p[1] - p[2]) * (p[1] - p[2]))))
                    < 0.001 * greatest(sqrt(list_sum(list_transform(n.w, lambda v: v * v))), 1) AS done
  FROM sw_w3 o, sw_n4 n),
sw_g5 AS (
  SELECT j, avg(c * x) AS g FROM (
    SELECT (CASE WHEN (ex.label * 2 - 1) * list_reduce(list_transform(list_zip(sw_w4.w, ex.features), lambda p: p[1] * p[2]), lambda a, b: a + b) < 1 THEN -(ex.label * 2 - 1) ELSE CAST(0 AS DOUBLE) END) AS c, unnest(ex.features) AS x, unnest(range(len(ex.features))) AS j
    FROM ex, sw_w4) GROUP BY j),
sw_n5 AS (
  SELECT list(w * (1 - 0.01 * (1 / sqrt(5))) - (1 / sqrt(5)) * g ORDER BY j) AS w
  FROM (SELECT unnest(w) AS w, unnest(range(len(w))) AS j FROM sw_w4) JOIN sw_g5 USING (j)),
sw_w5 AS (
  SELECT CASE WHEN o.done THEN o.w ELSE n.w END AS w,
         o.done OR sqrt(list_sum(list_transform(list_zip(n.w, o.w), lambda p: (p[1] - p[2]) * (p[1] - p[2]))))
                    < 0.001 * greatest(sqrt(list_sum(list_transform(n.w, lambda v: v * v))), 1) AS done
  FROM sw_w4 o, sw_n5 n),
sw_g6 AS (
  SELECT j, avg(c * x) AS g FROM (
    SELECT (CASE WHEN (ex.label * 2 - 1) * list_reduce(list_transform(list_zip(sw_w5.w, ex.features), lambda p: p[1] * p[2]), lambda a, b: a + b) < 1 THEN -(ex.label * 2 - 1) ELSE CAST(0 AS DOUBLE) END) AS c, unnest(ex.features) AS x, unnest(range(len(ex.features))) AS j
    FROM ex, sw_w5) GROUP BY j),
sw_n6 AS (
  SELECT list(w * (1 - 0.01 * (1 / sqrt(6))) - (1 / sqrt(6)) * g ORDER BY j) AS w
  FROM (SELECT unnest(w) AS w, unnest(range(len(w))) AS j FROM sw_w5) JOIN sw_g6 USING (j)),
sw_w6 AS (
  SELECT CASE WHEN o.done THEN o.w ELSE n.w END AS w,
         o.done OR sqrt(list_sum(list_transform(list_zip(n.w, o.w), lambda p: (p[1] - p[2]) * (p[1] - p[2]))))
                    < 0.001 * greatest(sqrt(list_sum(list_transform(n.w, lambda v: v * v))), 1) AS done
  FROM sw_w5 o, sw_n6 n),
sw_g7 AS (
  SELECT j, avg(c * x) AS g FROM (
    SELECT (CASE WHEN (ex.label * 2 - 1) * list_reduce(list_transform(list_zip(sw_w6.w, ex.features), lambda p: p[1] * p[2]), lambda a, b: a + b) < 1 THEN -(ex.label * 2 - 1) ELSE CAST(0 AS DOUBLE) END) AS c, unnest(ex.features) AS x, unnest(range(len(ex.features))) AS j
    FROM ex, sw_w6) GROUP BY j),
sw_n7 AS (
  SELECT list(w * (1 - 0.01 * (1 / sqrt(7))) - (1 / sqrt(7)) * g ORDER BY j) AS w
  FROM (SELECT unnest(w) AS w, unnest(range(len(w))) AS j FROM sw_w6) JOIN sw_g7 USING (j)),
sw_w7 AS (
  SELECT CASE WHEN o.done THEN o.w ELSE n.w END AS w,
         o.done OR sqrt(list_sum(list_transform(list_zip(n.w, o.w), lambda p: (p[1] - p[2]) * (p[1] - p[2]))))
                    < 0.001 * greatest(sqrt(list_sum(list_transform(n.w, lambda v: v * v))), 1) AS done
  FROM sw_w6 o, sw_n7 n),
sw_g8 AS (
  SELECT j, avg(c * x) AS g FROM (
    SELECT (CASE WHEN (ex.label * 2 - 1) * list_reduce(list_transform(list_zip(sw_w7.w, ex.features), lambda p: p[1] * p[2]), lambda a, b: a + b) < 1 THEN -(ex.label * 2 - 1) ELSE CAST(0 AS DOUBLE) END) AS c, unnest(ex.features) AS x, unnest(range(len(ex.features))) AS j
    FROM ex, sw_w7) GROUP BY j),
sw_n8 AS (
  SELECT list(w * (1 - 0.01 * (1 / sqrt(8))) - (1 / sqrt(8)) * g ORDER BY j) AS w
  FROM (SELECT unnest(w) AS w, unnest(range(len(w))) AS j FROM sw_w7) JOIN sw_g8 USING (j)),
sw_w8 AS (
  SELECT CASE WHEN o.done THEN o.w ELSE n.w END AS w,
         o.done OR sqrt(list_sum(list_transform(list_zip(n.w, o.w), lambda p: (p[1] - p[2]) * (p[1] - p[2]))))
                    < 0.001 * greatest(sqrt(list_sum(list_transform(n.w, lambda v: v * v))), 1) AS done
  FROM sw_w7 o, sw_n8 n),
sw_g9 AS (
  SELECT j, avg(c * x) AS g FROM (
    SELECT (CASE WHEN (ex.label * 2 - 1) * list_reduce(list_transform(list_zip(sw_w8.w, ex.features), lambda p: p[1] * p[2]), lambda a, b: a + b) < 1 THEN -(ex.label * 2 - 1) ELSE CAST(0 AS DOUBLE) END) AS c, unnest(ex.features) AS x, unnest(range(len(ex.features))) AS j
    FROM ex, sw_w8) GROUP BY j),
sw_n9 AS (
  SELECT list(w * (1 - 0.01 * (1 / sqrt(9))) - (1 / sqrt(9)) * g ORDER BY j) AS w
  FROM (SELECT unnest(w) AS w, unnest(range(len(w))) AS j FROM sw_w8) JOIN sw_g9 USING (j)),
sw_w9 AS (
  SELECT CASE WHEN o.done THEN o.w ELSE n.w END AS w,
         o.done OR sqrt(list_sum(list_transform(list_zip(n.w, o.w), lambda p: (p[1] - p[2]) * (p[1] - p[2]))))
                    < 0.001 * greatest(sqrt(list_sum(list_transform(n.w, lambda v: v * v))), 1) AS done
  FROM sw_w8 o, sw_n9 n),
sw_g10 AS (
  SELECT j, avg(c * x) AS g FROM (
    SELECT (CASE WHEN (ex.label * 2 - 1) * list_reduce(list_transform(list_zip(sw_w9.w, ex.features), lambda p: p[1] * p[2]), lambda a, b: a + b) < 1 THEN -(ex.label * 2 - 1) ELSE CAST(0 AS DOUBLE) END) AS c, unnest(ex.features) AS x, unnest(range(len(ex.features))) AS j
    FROM ex, sw_w9) GROUP BY j),
sw_n10 AS (
  SELECT list(w * (1 - 0.01 * (1 / sqrt(10))) - (1 / sqrt(10)) * g ORDER BY j) AS w
  FROM (SELECT unnest(w) AS w, unnest(range(len(w))) AS j FROM sw_w9) JOIN sw_g10 USING (j)),
sw_w10 AS (
  SELECT CASE WHEN o.done THEN o.w ELSE n.w END AS w,
         o.done OR sqrt(list_sum(list_transform(list_zip(n.w, o.w), lambda p: (p[1] - p[2]) * (p[1] - p[2]))))
                    < 0.001 * greatest(sqrt(list_sum(list_transform(n.w, lambda v: v * v))), 1) AS done
  FROM sw_w9 o, sw_n10 n),
sw AS (SELECT w FROM sw_w10)
SELECT CAST(j AS INTEGER) AS idx, w AS weight FROM (SELECT unnest(w) AS w, unnest(range(len(w))) AS j FROM sw)
