-- Equal-width histogram of each patient feature over 50 bins between its minimum and maximum;
-- a constant feature is widened by 0.5 each way, the last bin also holds the maximum.
WITH
{{claim_steps}},
feature_values AS MATERIALIZED (
  SELECT * FROM (
    SELECT unnest([
    {'feature': 'MME_last_365_days', 'value': CAST(MME_last_365_days AS DOUBLE)},
    {'feature': 'MME_last_2_years', 'value': CAST(MME_last_2_years AS DOUBLE)},
    {'feature': 'MME_prior_1_year', 'value': CAST(MME_prior_1_year AS DOUBLE)},
    {'feature': 'MME_120_2_years', 'value': CAST(MME_120_2_years AS DOUBLE)},
    {'feature': 'prscbr_last_2_years', 'value': CAST(prscbr_last_2_years AS DOUBLE)},
    {'feature': 'prscrbr_last_180_days', 'value': CAST(prscrbr_last_180_days AS DOUBLE)}
    ], recursive := true) FROM patient_features)
  WHERE value IS NOT NULL
),
bounds AS (
  SELECT feature,
         CASE WHEN min(value) = max(value) THEN min(value) - 0.5 ELSE min(value) END AS lo,
         CASE WHEN min(value) = max(value) THEN max(value) + 0.5 ELSE max(value) END AS hi
  FROM feature_values GROUP BY feature
),
widths AS (SELECT feature, lo, (hi - lo) / 50 AS width FROM bounds),
grid AS (SELECT feature, lo, width, CAST(unnest(range(1, 51)) AS INTEGER) AS bin FROM widths),
bin_counts AS (
  SELECT g.feature, g.bin, count(*) AS n
  FROM feature_values v JOIN grid g ON v.feature = g.feature
    AND v.value >= g.lo + (g.bin - 1) * g.width AND (v.value < g.lo + g.bin * g.width OR g.bin = 50)
  GROUP BY ALL
)
SELECT g.feature, g.bin, g.lo + (g.bin - 1) * g.width AS lower, g.lo + g.bin * g.width AS upper,
       CAST(coalesce(c.n, 0) AS BIGINT) AS count
FROM grid g LEFT JOIN bin_counts c ON c.feature = g.feature AND c.bin = g.bin
