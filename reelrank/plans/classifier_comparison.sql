-- PR and ROC areas of three classifiers' 0/1 training predictions.
WITH p AS (
  SELECT line_id, list_transform(string_split(line, chr(9)), lambda x: replace(x, '"', '')) AS f FROM page_lines),
ex AS (
  SELECT line_id, f[1] AS url, f[4] AS category,
         list_transform(f[5:26], lambda x: CASE WHEN x = '?' THEN CAST(0 AS DOUBLE) ELSE TRY_CAST(x AS DOUBLE) END) AS features,
         CAST(f[27] AS DOUBLE) AS label
  FROM p
  WHERE len(f) = 27 AND f[27] IN ('0', '1')
    AND list_aggregate(list_transform(f[5:26], lambda x: x = '?' OR regexp_matches(x, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')), 'bool_and')),
lw_w0 AS (SELECT list_transform(range((SELECT max(len(features)) FROM ex)), lambda i: CAST(0 AS DOUBLE)) AS w, false AS done),
lw_g1 AS (
  SELECT j, avg(c * x) AS g FROM (
    SELECT ((CASE WHEN list_reduce(list_transform(list_zip(lw_w0.w, ex.features), lambda p: p[1] * p[2]), lambda a, b: a + b) >= 0 THEN 1 / (1 + exp(-(list_reduce(list_transform(list_zip(lw_w0.w, ex.features), lambda p: p[1] * p[2]), lambda a, b: a + b)))) ELSE exp(list_reduce(list_transform(list_zip(lw_w0.w, ex.features), lambda p: p[1] * p[2]), lambda a, b: a + b)) / (1 + exp(list_reduce(list_transform(list_zip(lw_w0.w, ex.features), lambda p: p[1] * p[2]), lambda a, b: a + b))) END) - ex.label) AS c, unnest(ex.features) AS x, unnest(range(len(ex.features))) AS j
    FROM ex, lw_w0) GROUP BY j),
lw_n1 AS (
  SELECT list(w * (1 - 0 * (1 / sqrt(1))) - (1 / sqrt(1)) * g ORDER BY j) AS w
  FROM (SELECT unnest(w) AS w, unnest(range(len(w))) AS j FROM lw_w0) JOIN lw_g1 USING (j)),
lw_w1 AS (
  SELECT CASE WHEN o.done THEN o.w ELSE n.w END AS w,
         o.done OR sqrt(list_sum(list_transform(list_zip(n.w, o.w), lambda p: (p[1] - p[2]) * (p[1] - p[2]))))
                    < 0.001 * greatest(sqrt(list_sum(list_transform(n.w, lambda v: v * v))), 1) AS done
  FROM lw_w0 o, lw_n1 n),
lw_g2 AS (
  SELECT j, avg(c * x) AS g FROM (
    SELECT ((CASE WHEN list_reduce(list_transform(list_zip(lw_w1.w, ex.features), lambda p: p[1] * p[2]), lambda a, b: a + b) >= 0 THEN 1 / (1 + exp(-(list_reduce(list_transform(list_zip(lw_w1.w, ex.features), lambda p: p[1] * p[2]), lambda a, b: a + b)))) ELSE exp(list_reduce(list_transform(list_zip(lw_w1.w, ex.features), lambda p: p[1] * p[2]), lambda a, b: a + b)) / (1 + exp(list_reduce(list_transform(list_zip(lw_w1.w, ex.features), lambda p: p[1] * p[2]), lambda a, b: a + b))) END) - ex.label) AS c, unnest(ex.features) AS x, unnest(range(len(ex.features))) AS j
    FROM ex, lw_w1) GROUP BY j),
lw_n2 AS (
  SELECT list(w * (1 - 0 * (1 / sqrt(2))) - (1 / sqrt(2)) * g ORDER BY j) AS w
  FROM (SELECT unnest(w) AS w, unnest(range(len(w))) AS j FROM lw_w1) JOIN lw_g2 USING (j)),
lw_w2 AS (
  SELECT CASE WHEN o.done THEN o.w ELSE n.w END AS w,
         o.done OR sqrt(list_sum(list_transform(list_zip(n.w, o.w), lambda p: (p[1] - p[2]) * (p[1] - p[2]))))
                    < 0.001 * greatest(sqrt(list_sum(list_transform(n.w, lambda v: v * v))), 1) AS done
  FROM lw_w1 o, lw_n2 n),
lw_g3 AS (
  SELECT j, avg(c * x) AS g FROM (
    SELECT ((CASE WHEN list_reduce(list_transform(list_zip(lw_w2.w, ex.features), lambda p: p[1] * p[2]), lambda a, b: a + b) >= 0 THEN 1 / (1 + exp(-(list_reduce(list_transform(list_zip(lw_w2.w, ex.features), lambda p: p[1] * p[2]), lambda a, b: a + b)))) ELSE exp(list_reduce(list_transform(list_zip(lw_w2.w, ex.features), lambda p: p[1] * p[2]), lambda a, b: a + b)) / (1 + exp(list_reduce(list_transform(list_zip(lw_w2.w, ex.features), lambda p: p[1] * p[2]), lambda a, b: a + b))) END) - ex.label) AS c, unnest(ex.features) AS x, unnest(range(len(ex.features))) AS j
    FROM ex, lw_w2) GROUP BY j),
lw_n3 AS (
  SELECT list(w * (1 - 0 * (1 / sqrt(3))) - (1 / sqrt(3)) * g ORDER BY j) AS w
  FROM (SELECT unnest(w) AS w, unnest(range(len(w))) AS j FROM lw_w2) JOIN lw_g3 USING (j)),
lw_w3 AS (
  SELECT CASE WHEN o.done THEN o.w ELSE n.w END AS w,
         o.done OR sqrt(list_sum(list_transform(list_zip(n.w, o.w), lambda p: (p[1] - p[2]) * (p[1] - p[2]))))
                    < 0.001 * greatest(sqrt(list_sum(list_transform(n.w, lambda v: v * v))), 1) AS done
  FROM lw_w2 o, lw_n3 n),
lw_g4 AS (
  SELECT j, avg(c * x) AS g FROM (
    SELECT ((CASE WHEN list_reduce(list_transform(list_zip(lw_w3.w, ex.features), lambda p: p[1] * p[2]), lambda a, b: a + b) >= 0 THEN 1 / (1 + exp(-(list_reduce(list_transform(list_zip(lw_w3.w, ex.features), lambda p: p[1] * p[2]), lambda a, b: a + b)))) ELSE exp(list_reduce(list_transform(list_zip(lw_w3.w, ex.features), lambda p: p[1] * p[2]), lambda a, b: a + b)) / (1 + exp(list_reduce(list_transform(list_zip(lw_w3.w, ex.features), lambda p: p[1] * p[2]), lambda a, b: a + b))) END) - ex.label) AS c, unnest(ex.features) AS x, unnest(range(len(ex.features))) AS j
    FROM ex, lw_w3) GROUP BY j),
lw_n4 AS (
  SELECT list(w * (1 - 0 * (1 / sqrt(4))) - (1 / sqrt(4)) * g ORDER BY j) AS w
  FROM (SELECT unnest(w) AS w, unnest(range(len(w))) AS j FROM lw_w3) JOIN lw_g4 USING (j)),
lw_w4 AS (
  SELECT CASE WHEN o.done THEN o.w ELSE n.w END AS w,
         o.done OR sqrt(list_sum(list_transform(list_zip(n.w, o.w), lambda p: (p[1] - p[2]) * (p[1] - p[2]))))
                    < 0.001 * greatest(sqrt(list_sum(list_transform(n.w, lambda v: v * v))), 1) AS done
  FROM lw_w3 o, lw_n4 n),
lw_g5 AS (
  SELECT j, avg(c * x) AS g FROM (
    SELECT ((CASE WHEN list_reduce(list_transform(list_zip(lw_w4.w, ex.features), lambda p: p[1] * p[2]), lambda a, b: a + b) >= 0 THEN 1 / (1 + exp(-(list_reduce(list_transform(list_zip(lw_w4.w, ex.features), lambda p: p[1] * p[2]), lambda a, b: a + b)))) ELSE exp(list_reduce(list_transform(list_zip(lw_w4.w, ex.features), lambda p: p[1] * p[2]), lambda a, b: a + b)) / (1 + exp(list_reduce(list_transform(list_zip(lw_w4.w, ex.features), lambda p: p[1] * p[2]), lambda a, b: a + b))) END) - ex.label) AS c, unnest(ex.features) AS x, unnest(range(len(ex.features))) AS j
    FROM ex, lw_w4) GROUP BY j),
lw_n5 AS (
  SELECT list(w * (1 - 0 * (1 / sqrt(5))) - (1 / sqrt(5)) * g ORDER BY j) AS w
  FROM (SELECT unnest(w) AS w, unnest(range(len(w))) AS j FROM lw_w4) JOIN lw_g5 USING (j)),
lw_w5 AS (
  SELECT CASE WHEN o.done THEN o.w ELSE n.w END AS w,
         o.done OR sqrt(list_sum(list_transform(list_zip(n.w, o.w), lambda p: (p[1] - p[2]) * (p[1] - p[2]))))
                    < 0.001 * greatest(sqrt(list_sum(list_transform(n.w, lambda v: v * v))), 1) AS done
  FROM lw_w4 o, lw_n5 n),
lw_g6 AS (
  SELECT j, avg(c * x) AS g FROM (
    SELECT ((CASE WHEN list_reduce(list_transform(list_zip(lw_w5.w, ex.features), lambda p: p[1] * p[2]), lambda a, b: a + b) >= 0 THEN 1 / (1 + exp(-(list_reduce(list_transform(list_zip(lw_w5.w, ex.features), lambda p: p[1] * p[2]), lambda a, b: a + b)))) ELSE exp(list_reduce(list_transform(list_zip(lw_w5.w, ex.features), lambda p: p[1] * p[2]), lambda a, b: a + b)) / (1 + exp(list_reduce(list_transform(list_zip(lw_w5.w, ex.features), lambda p: p[1] * p[2]), lambda a, b: a + b))) END) - ex.label) AS c, unnest(ex.features) AS x, unnest(range(len(ex.features))) AS j
    FROM ex, lw_w5) GROUP BY j),
lw_n6 AS (
  SELECT list(w * (1 - 0 * (1 / sqrt(6))) - (1 / sqrt(6)) * g ORDER BY j) AS w
  FROM (SELECT unnest(w) AS w, unnest(range(len(w))) AS j FROM lw_w5) JOIN lw_g6 USING (j)),
lw_w6 AS (
  SELECT CASE WHEN o.done THEN o.w ELSE n.w END AS w,
         o.done OR sqrt(list_sum(list_transform(list_zip(n.w, o.w), lambda p: (p[1] - p[2]) * (p[1] - p[2]))))
                    < 0.001 * greatest(sqrt(list_sum(list_transform(n.w, lambda v: v * v))), 1) AS done
  FROM lw_w5 o, lw_n6 n),
lw_g7 AS (
  SELECT j, avg(c * x) AS g FROM (
    SELECT ((CASE WHEN list_reduce(list_transform(list_zip(lw_w6.w, ex.features), lambda p: p[1] * p[2]), lambda a, b: a + b) >= 0 THEN 1 / (1 + exp(-(list_reduce(list_transform(list_zip(lw_w6.w, ex.features), lambda p: p[1] * p[2]), lambda a, b: a + b)))) ELSE exp(list_reduce(list_transform(list_zip(lw_w6.w, ex.features), lambda p: p[1] * p[2]), lambda a, b: a + b)) / (1 + exp(list_reduce(list_transform(list_zip(lw_w6.w, ex.features), lambda p: p[1] * p[2]), lambda a, b: a + b))) END) - ex.label) AS c, unnest(ex.features) AS x, unnest(range(len(ex.features))) AS j
    FROM ex, lw_w6) GROUP BY j),
lw_n7 AS (
  SELECT list(w * (1 - 0 * (1 / sqrt(7))) - (1 / sqrt(7)) * g ORDER BY j) AS w
  FROM (SELECT unnest(w) AS w, unnest(range(len(w))) AS j FROM lw_w6) JOIN lw_g7 USING (j)),
lw_w7 AS (
  SELECT CASE WHEN o.done THEN o.w ELSE n.w END AS w,
         o.done OR sqrt(list_sum(list_transform(list_zip(n.w, o.w), lambda p: (p[1] - p[2]) * (p[1] - p[2]))))
                    < 0.001 * greatest(sqrt(list_sum(list_transform(n.w, lambda v: v * v))), 1) AS done
  FROM lw_w6 o, lw_n7 n),
lw_g8 AS (
  SELECT j, avg(c * x) AS g FROM (
    SELECT ((CASE WHEN list_reduce(list_transform(list_zip(lw_w7.w, ex.features), lambda p: p[1] * p[2]), lambda a, b: a + b) >= 0 THEN 1 / (1 + exp(-(list_reduce(list_transform(list_zip(lw_w7.w, ex.features), lambda p: p[1] * p[2]), lambda a, b: a + b)))) ELSE exp(list_reduce(list_transform(list_zip(lw_w7.w, ex.features), lambda p: p[1] * p[2]), lambda a, b: a + b)) / (1 + exp(list_reduce(list_transform(list_zip(lw_w7.w, ex.features), lambda p: p[1] * p[2]), lambda a, b: a + b))) END) - ex.label) AS c, unnest(ex.features) AS x, unnest(range(len(ex.features))) AS j
    FROM ex, lw_w7) GROUP BY j),
lw_n8 AS (
  SELECT list(w * (1 - 0 * (1 / sqrt(8))) - (1 / sqrt(8)) * g ORDER BY j) AS w
  FROM (SELECT unnest(w) AS w, unnest(range(len(w))) AS j FROM lw_w7) JOIN lw_g8 USING (j)),
lw_w8 AS (
  SELECT CASE WHEN o.done THEN o.w ELSE n.w END AS w,
         o.done OR sqrt(list_sum(list_transform(list_zip(n.w, o.w), lambda p: (p[1] - p[2]) * (p[1] - p[2]))))
                    < 0.001 * greatest(sqrt(list_sum(list_transform(n.w, lambda v: v * v))), 1) AS done
  FROM lw_w7 o, lw_n8 n),
lw_g9 AS (
  SELECT j, avg(c * x) AS g FROM (
    SELECT ((CASE WHEN list_reduce(list_transform(list_zip(lw_w8.w, ex.features), lambda p: p[1] * p[2]), lambda a, b: a + b) >= 0 THEN 1 / (1 + exp(-(list_reduce(list_transform(list_zip(lw_w8.w, ex.features), lambda p: p[1] * p[2]), lambda a, b: a + b)))) ELSE exp(list_reduce(list_transform(list_zip(lw_w8.w, ex.features), lambda p: p[1] * p[2]), lambda a, b: a + b)) / (1 + exp(list_reduce(list_transform(list_zip(lw_w8.w, ex.features), lambda p: p[1] * p[2]), lambda a, b: a + b))) END) - ex.label) AS c, unnest(ex.features) AS x, unnest(range(len(ex.features))) AS j
    FROM ex, lw_w8) GROUP BY j),
lw_n9 AS (
  SELECT list(w * (1 - 0 * (1 / sqrt(9))) - (1 / sqrt(9)) * g ORDER BY j) AS w
  FROM (SELECT unnest(w) AS w, unnest(range(len(w))) AS j FROM lw_w8) JOIN lw_g9 USING (j)),
lw_w9 AS (
  SELECT CASE WHEN o.done THEN o.w ELSE n.w END AS w,
         o.done OR sqrt(list_sum(list_transform(list_zip(n.w, o.w), lambda p: (p[1] - p[2]) * (p[1] - p[2]))))
                    < 0.001 * greatest(sqrt(list_sum(list_transform(n.w, lambda v: v * v))), 1) AS done
  FROM lw_w8 o, lw_n9 n),
lw_g10 AS (
  SELECT j, avg(c * x) AS g FROM (
    SELECT ((CASE WHEN list_reduce(list_transform(list_zip(lw_w9.w, ex.features), lambda p: p[1] * p[2]), lambda a, b: a + b) >= 0 THEN 1 / (1 + exp(-(list_reduce(list_transform(list_zip(lw_w9.w, ex.features), lambda p: p[1] * p[2]), lambda a, b: a + b)))) ELSE exp(list_reduce(list_transform(list_zip(lw_w9.w, ex.features), lambda p: p[1] * p[2]), lambda a, b: a + b)) / (1 + exp(list_reduce(list_transform(list_zip(lw_w9.w, ex.features), lambda p: p[1] * p[2]), lambda a, b: a + b))) END) - ex.label) AS c, unnest(ex.features) AS x, unnest(range(len(ex.features))) AS j
    FROM ex, lw_w9) GROUP BY j),
lw_n10 AS (
  SELECT list(w * (1 - 0 * (1 / sqrt(10))) - (1 / sqrt(10)) * g ORDER BY j) AS w
  FROM (SELECT unnest(w) AS w, unnest(range(len(w))) AS j FROM lw_w9) JOIN lw_g10 USING (j)),
lw_w10 AS (
  SELECT CASE WHEN o.done THEN o.w ELSE n.w END AS w,
         o.done OR sqrt(list_sum(list_transform(list_zip(n.w, o.w), lambda p: (p[1] - p[2]) * (p[1] - p[2]))))
                    < 0.001 * greatest(sqrt(list_sum(list_transform(n.w, lambda v: v * v))), 1) AS done
  FROM lw_w9 o, lw_n10 n),
lw AS (SELECT w FROM lw_w10),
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
sw AS (SELECT w FROM sw_w10),
cl AS (SELECT line_id, label, list_transform(features, lambda x: greatest(x, CAST(0 AS DOUBLE))) AS features FROM ex),
cells AS (SELECT label, unnest(features) AS x, unnest(range(22)) AS j FROM cl),
s AS (SELECT label, j, sum(x) AS s_cj FROM cells GROUP BY label, j),
sc AS (SELECT label, sum(s_cj) AS s_c, count(*) AS d FROM s GROUP BY label),
nc AS (SELECT label, count(*) AS n_c FROM cl GROUP BY label),
nb AS (SELECT s.label, ln((any_value(nc.n_c) + 1.0) / ((SELECT count(*) FROM cl) + 2.0)) AS log_prior,
              list(ln((s.s_cj + 1.0) / (sc.s_c + sc.d * 1.0)) ORDER BY s.j) AS theta
       FROM s JOIN sc USING (label) JOIN nc USING (label) GROUP BY s.label),
lp AS (SELECT label, CASE WHEN list_reduce(list_transform(list_zip(lw.w, ex.features), lambda p: p[1] * p[2]), lambda a, b: a + b) > 0 THEN 1.0 ELSE 0.0 END AS prediction FROM ex, lw),
sp AS (SELECT label, CASE WHEN list_reduce(list_transform(list_zip(sw.w, ex.features), lambda p: p[1] * p[2]), lambda a, b: a + b) > 0 THEN 1.0 ELSE 0.0 END AS prediction FROM ex, sw),
nbs AS (SELECT cl.line_id, cl.label, nb.label AS cls, nb.log_prior + list_reduce(list_transform(list_zip(nb.theta, cl.features), lambda p: p[1] * p[2]), lambda a, b: a + b) AS score FROM cl, nb),
np AS (SELECT any_value(label) AS label, arg_max(cls, [score, -cls]) AS prediction FROM nbs GROUP BY line_id),
la_grp AS (SELECT prediction AS score, count(*) FILTER (WHERE label = 1) AS tp, count(*) FILTER (WHERE label <> 1) AS fp FROM lp GROUP BY 1),
la_tot AS (SELECT sum(tp) AS P, sum(fp) AS N FROM la_grp),
la_cum AS (SELECT *, sum(tp) OVER (ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS ctp,
                      sum(fp) OVER (ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS cfp FROM la_grp),
la_pts AS (SELECT c.*, c.ctp - c.tp AS ptp, c.cfp - c.fp AS pfp, t.P, t.N FROM la_cum c, la_tot t),
la AS (
  SELECT
    CASE WHEN max(P) > 0 THEN sum(
      (CAST(ctp AS DOUBLE) / P - CAST(ptp AS DOUBLE) / P) *
      (CAST(ctp AS DOUBLE) / (ctp + cfp) + CASE WHEN ptp + pfp = 0 THEN CAST(ctp AS DOUBLE) / (ctp + cfp) ELSE CAST(ptp AS DOUBLE) / (ptp + pfp) END) / 2) END AS area_under_pr,
    CASE WHEN max(P) > 0 AND max(N) > 0 THEN sum(
      (CAST(cfp AS DOUBLE) / N - CAST(pfp AS DOUBLE) / N) * (CAST(ctp AS DOUBLE) / P + CAST(ptp AS DOUBLE) / P) / 2) END AS area_under_roc
  FROM la_pts),
sa_grp AS (SELECT prediction AS score, count(*) FILTER (WHERE label = 1) AS tp, count(*) FILTER (WHERE label <> 1) AS fp FROM sp GROUP BY 1),
sa_tot AS (SELECT sum(tp) AS P, sum(fp) AS N FROM sa_grp),
sa_cum AS (SELECT *, sum(tp) OVER (ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS ctp,
                      sum(fp) OVER (ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS cfp FROM sa_grp),
sa_pts AS (SELECT c.*, c.ctp - c.tp AS ptp, c.cfp - c.fp AS pfp, t.P, t.N FROM sa_cum c, sa_tot t),
sa AS (
  SELECT
    CASE WHEN max(P) > 0 THEN sum(
      (CAST(ctp AS DOUBLE) / P - CAST(ptp AS DOUBLE) / P) *
      (CAST(ctp AS DOUBLE) / (ctp + cfp) + CASE WHEN ptp + pfp = 0 THEN CAST(ctp AS DOUBLE) / (ctp + cfp) ELSE CAST(ptp AS DOUBLE) / (ptp + pfp) END) / 2) END AS area_under_pr,
    CASE WHEN max(P) > 0 AND max(N) > 0 THEN sum(
      (CAST(cfp AS DOUBLE) / N - CAST(pfp AS DOUBLE) / N) * (CAST(ctp AS DOUBLE) / P + CAST(ptp AS DOUBLE) / P) / 2) END AS area_under_roc
  FROM sa_pts),
na_grp AS (SELECT prediction AS score, count(*) FILTER (WHERE label = 1) AS tp, count(*) FILTER (WHERE label <> 1) AS fp FROM np GROUP BY 1),
na_tot AS (SELECT sum(tp) AS P, sum(fp) AS N FROM na_grp),
na_cum AS (SELECT *, sum(tp) OVER (ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS ctp,
                      sum(fp) OVER (ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS cfp FROM na_grp),
na_pts AS (SELECT c.*, c.ctp - c.tp AS ptp, c.cfp - c.fp AS pfp, t.P, t.N FROM na_cum c, na_tot t),
na AS (
  SELECT
    CASE WHEN max(P) > 0 THEN sum(
      (CAST(ctp AS DOUBLE) / P - CAST(ptp AS DOUBLE) / P) *
      (CAST(ctp AS DOUBLE) / (ctp + cfp) + CASE WHEN ptp + pfp = 0 THEN CAST(ctp AS DOUBLE) / (ctp + cfp) ELSE CAST(ptp AS DOUBLE) / (ptp + pfp) END) / 2) END AS area_under_pr,
    CASE WHEN max(P) > 0 AND max(N) > 0 THEN sum(
      (CAST(cfp AS DOUBLE) / N - CAST(pfp AS DOUBLE) / N) * (CAST(ctp AS DOUBLE) / P + CAST(ptp AS DOUBLE) / P) / 2) END AS area_under_roc
  FROM na_pts)
SELECT 'logistic' AS model, area_under_pr, area_under_roc FROM la
UNION ALL SELECT 'svm', area_under_pr, area_under_roc FROM sa
UNION ALL SELECT 'naive_bayes', area_under_pr, area_under_roc FROM na
