-- Per-class density histograms: 30 equal-width bins per feature and label over that class's own
-- range, density = count / (class values * bin width).
WITH
{{claim_steps}},
feature_values AS MATERIALIZED (
  SELECT * FROM (
    SELECT oud_label, unnest([
    {'feature': 'MME_last_365_days', 'value': CAST(MME_last_365_days AS DOUBLE)},
    {'feature': 'MME_last_2_years', 'value': CAST(MME_last_2_years AS DOUBLE)},
    {'feature': 'MME_prior_1_year', 'value': CAST(MME_prior_1_year AS DOUBLE)},
    {'feature': 'MME_120_2_years', 'value': CAST(MME_120_2_years AS DOUBLE)},
    {'feature': 'prscbr_last_2_years', 'value': CAST(prscbr_last_2_years AS DOUBLE)},
    {'feature': 'prscrbr_last_180_days', 'value': CAST(prscrbr_last_180_days AS DOUBLE)}
    ], recursive := true) FROM labeled WHERE oud_label IS NOT NULL)
  WHERE value IS NOT NULL
),
bounds AS (
  SELECT feature, oud_label, count(*) AS n,
         CASE WHEN min(value) = max(value) THEN min(value) - 0.5 ELSE min(value) END AS lo,
         CASE WHEN min(value) = max(value) THEN max(value) + 0.5 ELSE max(value) END AS hi
  FROM feature_values GROUP BY feature, oud_label
),
widths AS (SELECT feature, oud_label, n, lo, (hi - lo) / 30 AS width FROM bounds),
grid AS (SELECT feature, oud_label, n, lo, width, CAST(unnest(range(1, 31)) AS INTEGER) AS bin FROM widths),
bin_counts AS (
  SELECT g.feature, g.oud_label, g.bin, count(*) AS c
  FROM feature_values v JOIN grid g ON v.feature = g.feature AND v.oud_label = g.oud_label
    AND v.value >= g.lo + (g.bin - 1) * g.width AND (v.value < g.lo + g.bin * g.width OR g.bin = 30)
  GROUP BY ALL
)
SELECT g.feature, CAST(g.oud_label AS INTEGER) AS oud_label, g.bin,
       g.lo + (g.bin - 1) * g.width AS lower, g.lo + g.bin * g.width AS upper,
       CAST(coalesce(c.c, 0) AS BIGINT) AS count,
       coalesce(c.c, 0) / (g.n * g.width) AS density
FROM grid g LEFT JOIN bin_counts c ON c.feature = g.feature AND c.oud_label = g.oud_label AND c.bin = g.bin
