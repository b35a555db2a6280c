-- PR area of the page classifier's margins.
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
  FROM ex JOIN cats USING (category)),
std_cells AS (SELECT line_id, unnest(features) AS x, unnest(range(len(features))) AS j FROM asm),
std_stats AS (SELECT j, avg(x) AS m, coalesce(stddev_samp(x), 0) AS s FROM std_cells GROUP BY j),
std AS (
  SELECT c.line_id, any_value(src.label) AS label,
         list(CASE WHEN st.s = 0 THEN CAST(0 AS DOUBLE) ELSE (c.x - st.m) / st.s END ORDER BY c.j) AS features
  FROM std_cells c JOIN std_stats st USING (j) JOIN asm src ON src.line_id = c.line_id
  GROUP BY c.line_id),
lw_w0 AS (SELECT list_transform(range((SELECT max(len(features)) FROM std)), lambda i: CAST(0 AS DOUBLE)) AS w, false AS done),
lw_g1 AS (
  SELECT j, avg(c * x) AS g FROM (
    SELECT ((CASE WHEN list_reduce(list_transform(list_zip(lw_w0.w, std.features), lambda p: p[1] * p[2]), lambda a, b: a + b) >= 0 THEN 1 / (1 + exp(-(list_reduce(list_transform(list_zip(lw_w0.w, std.features), lambda p: p[1] * p[2]), lambda a, b: a + b)))) ELSE exp(list_reduce(list_transform(list_zip(lw_w0.w, std.features), lambda p: p[1] * p[2]), lambda a, b: a + b)) / (1 + exp(list_reduce(list_transform(list_zip(lw_w0.w, std.features), lambda p: p[1] * p[2]), lambda a, b: a + b))) END) - std.label) AS c, unnest(std.features) AS x, unnest(range(len(std.features))) AS j
    FROM std, lw_w0) GROUP BY j),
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
    SELECT ((CASE WHEN list_reduce(list_transform(list_zip(lw_w1.w, std.features), lambda p: p[1] * p[2]), lambda a, b: a + b) >= 0 THEN 1 / (1 + exp(-(list_reduce(list_transform(list_zip(lw_w1.w, std.features), lambda p: p[1] * p[2]), lambda a, b: a + b)))) ELSE exp(list_reduce(list_transform(list_zip(lw_w1.w, std.features), lambda p: p[1] * p[2]), lambda a, b: a + b)) / (1 + exp(list_reduce(list_transform(list_zip(lw_w1.w, std.features), lambda p: p[1] * p[2]), lambda a, b: a + b))) END) - std.label) AS c, unnest(std.features) AS x, unnest(range(len(std.features))) AS j
    FROM std, lw_w1) GROUP BY j),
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
    SELECT ((CASE WHEN list_reduce(list_transform(list_zip(lw_w2.w, std.features), lambda p: p[1] * p[2]), lambda a, b: a + b) >= 0 THEN 1 / (1 + exp(-(list_reduce(list_transform(list_zip(lw_w2.w, std.features), lambda p: p[1] * p[2]), lambda a, b: a + b)))) ELSE exp(list_reduce(list_transform(list_zip(lw_w2.w, std.features), lambda p: p[1] * p[2]), lambda a, b: a + b)) / (1 + exp(list_reduce(list_transform(list_zip(lw_w2.w, std.features), lambda p: p[1] * p[2]), lambda a, b: a + b))) END) - std.label) AS c, unnest(std.features) AS x, unnest(range(len(std.features))) AS j
    FROM std, lw_w2) GROUP BY j),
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
    SELECT ((CASE WHEN list_reduce(list_transform(list_zip(lw_w3.w, std.features), lambda p: p[1] * p[2]), lambda a, b: a + b) >= 0 THEN 1 / (1 + exp(-(list_reduce(list_transform(list_zip(lw_w3.w, std.features), lambda p: p[1] * p[2]), lambda a, b: a + b)))) ELSE exp(list_reduce(list_transform(list_zip(lw_w3.w, std.features), lambda p: p[1] * p[2]), lambda a, b: a + b)) / (1 + exp(list_reduce(list_transform(list_zip(lw_w3.w, std.features), lambda p: p[1] * p[2]), lambda a, b: a + b))) END) - std.label) AS c, unnest(std.features) AS x, unnest(range(len(std.features))) AS j
    FROM std, lw_w3) GROUP BY j),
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
    SELECT ((CASE WHEN list_reduce(list_transform(list_zip(lw_w4.w, std.features), lambda p: p[1] * p[2]), lambda a, b: a + b) >= 0 THEN 1 / (1 + exp(-(list_reduce(list_transform(list_zip(lw_w4.w, std.features), lambda p: p[1] * p[2]), lambda a, b: a + b)))) ELSE exp(list_reduce(list_transform(list_zip(lw_w4.w, std.features), lambda p: p[1] * p[2]), lambda a, b: a + b)) / (1 + exp(list_reduce(list_transform(list_zip(lw_w4.w, std.features), lambda p: p[1] * p[2]), lambda a, b: a + b))) END) - std.label) AS c, unnest(std.features) AS x, unnest(range(len(std.features))) AS j
    FROM std, lw_w4) GROUP BY j),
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
    SELECT ((CASE WHEN list_reduce(list_transform(list_zip(lw_w5.w, std.features), lambda p: p[1] * p[2]), lambda a, b: a + b) >= 0 THEN 1 / (1 + exp(-(list_reduce(list_transform(list_zip(lw_w5.w, std.features), lambda p: p[1] * p[2]), lambda a, b: a + b)))) ELSE exp(list_reduce(list_transform(list_zip(lw_w5.w, std.features), lambda p: p[1] * p[2]), lambda a, b: a + b)) / (1 + exp(list_reduce(list_transform(list_zip(lw_w5.w, std.features), lambda p: p[1] * p[2]), lambda a, b: a + b))) END) - std.label) AS c, unnest(std.features) AS x, unnest(range(len(std.features))) AS j
    FROM std, lw_w5) GROUP BY j),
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
    SELECT ((CASE WHEN list_reduce(list_transform(list_zip(lw_w6.w, std.features), lambda p: p[1] * p[2]), lambda a, b: a + b) >= 0 THEN 1 / (1 + exp(-(list_reduce(list_transform(list_zip(lw_w6.w, std.features), lambda p: p[1] * p[2]), lambda a, b: a + b)))) ELSE exp(list_reduce(list_transform(list_zip(lw_w6.w, std.features), lambda p: p[1] * p[2]), lambda a, b: a + b)) / (1 + exp(list_reduce(list_transform(list_zip(lw_w6.w, std.features), lambda p: p[1] * p[2]), lambda a, b: a + b))) END) - std.label) AS c, unnest(std.features) AS x, unnest(range(len(std.features))) AS j
    FROM std, lw_w6) GROUP BY j),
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
    SELECT ((CASE WHEN list_reduce(list_transform(list_zip(lw_w7.w, std.features), lambda p: p[1] * p[2]), lambda a, b: a + b) >= 0 THEN 1 / (1 + exp(-(list_reduce(list_transform(list_zip(lw_w7.w, std.features), lambda p: p[1] * p[2]), lambda a, b: a + b)))) ELSE exp(list_reduce(list_transform(list_zip(lw_w7.w, std.features), lambda p: p[1] * p[2]), lambda a, b: a + b)) / (1 + exp(list_reduce(list_transform(list_zip(lw_w7.w, std.features), lambda p: p[1] * p[2]), lambda a, b: a + b))) END) - std.label) AS c, unnest(std.features) AS x, unnest(range(len(std.features))) AS j
    FROM std, lw_w7) GROUP BY j),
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
    SELECT ((CASE WHEN list_reduce(list_transform(list_zip(lw_w8.w, std.features), lambda p: p[1] * p[2]), lambda a, b: a + b) >= 0 THEN 1 / (1 + exp(-(list_reduce(list_transform(list_zip(lw_w8.w, std.features), lambda p: p[1] * p[2]), lambda a, b: a + b)))) ELSE exp(list_reduce(list_transform(list_zip(lw_w8.w, std.features), lambda p: p[1] * p[2]), lambda a, b: a + b)) / (1 + exp(list_reduce(list_transform(list_zip(lw_w8.w, std.features), lambda p: p[1] * p[2]), lambda a, b: a + b))) END) - std.label) AS c, unnest(std.features) AS x, unnest(range(len(std.features))) AS j
    FROM std, lw_w8) GROUP BY j),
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
    SELECT ((CASE WHEN list_reduce(list_transform(list_zip(lw_w9.w, std.features), lambda p: p[1] * p[2]), lambda a, b: a + b) >= 0 THEN 1 / (1 + exp(-(list_reduce(list_transform(list_zip(lw_w9.w, std.features), lambda p: p[1] * p[2]), lambda a, b: a + b)))) ELSE exp(list_reduce(list_transform(list_zip(lw_w9.w, std.features), lambda p: p[1] * p[2]), lambda a, b: a + b)) / (1 + exp(list_reduce(list_transform(list_zip(lw_w9.w, std.features), lambda p: p[1] * p[2]), lambda a, b: a + b))) END) - std.label) AS c, unnest(std.features) AS x, unnest(range(len(std.features))) AS j
    FROM std, lw_w9) GROUP BY j),
lw_n10 AS (
  SELECT list(w * (1 - 0 * (1 / sqrt(10))) - (1 / sqrt(10)) * g ORDER BY j) AS w
  FROM (SELECT unnest(w) AS w, unnest(range(len(w))) AS j FROM lw_w9) JOIN lw_g10 USING (j)),
lw_w10 AS (
  SELECT CASE WHEN o.done THEN o.w ELSE n.w END AS w,
         o.done OR sqrt(list_sum(list_transform(list_zip(n.w, o.w), lambda p: (p[1] - p[2]) * (p[1] - p[2]))))
                    < 0.001 * greatest(sqrt(list_sum(list_transform(n.w, lambda v: v * v))), 1) AS done
  FROM lw_w9 o, lw_n10 n),
lw AS (SELECT w FROM lw_w10),
pred AS (SELECT line_id, label, list_reduce(list_transform(list_zip(lw.w, std.features), lambda p: p[1] * p[2]), lambda a, b: a + b) AS margin FROM std, lw),
ar_grp AS (SELECT margin AS score, count(*) FILTER (WHERE label = 1) AS tp, count(*) FILTER (WHERE label <> 1) AS fp FROM pred GROUP BY 1),
ar_tot AS (SELECT sum(tp) AS P, sum(fp) AS N FROM ar_grp),
ar_cum AS (SELECT *, sum(tp) OVER (ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS ctp,
                      sum(fp) OVER (ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS cfp FROM ar_grp),
ar_pts AS (SELECT c.*, c.ctp - c.tp AS ptp, c.cfp - c.fp AS pfp, t.P, t.N FROM ar_cum c, ar_tot t),
ar AS (
  SELECT
    CASE WHEN max(P) > 0 THEN sum(
      (CAST(ctp AS DOUBLE) / P - CAST(ptp AS DOUBLE) / P) *
      (CAST(ctp AS DOUBLE) / (ctp + cfp) + CASE WHEN ptp + pfp = 0 THEN CAST(ctp AS DOUBLE) / (ctp + cfp) ELSE CAST(ptp AS DOUBLE) / (ptp + pfp) END) / 2) END AS area_under_pr,
    CASE WHEN max(P) > 0 AND max(N) > 0 THEN sum(
      (CAST(cfp AS DOUBLE) / N - CAST(pfp AS DOUBLE) / N) * (CAST(ctp AS DOUBLE) / P + CAST(ptp AS DOUBLE) / P) / 2) END AS area_under_roc
  FROM ar_pts)
SELECT area_under_pr FROM ar
