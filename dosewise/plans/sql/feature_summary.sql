-- Mean, median, spread, range and nulls of each patient feature.
WITH
{{claim_steps}}
SELECT feature, avg(value) AS mean, median(value) AS median, stddev_samp(value) AS std,
       min(value) AS min, max(value) AS max, count(*) FILTER (WHERE value IS NULL) AS nulls
FROM (SELECT k.feature,
             CASE k.feature WHEN 'MME_last_365_days' THEN CAST(MME_last_365_days AS DOUBLE) WHEN 'MME_last_2_years' THEN CAST(MME_last_2_years AS DOUBLE) WHEN 'MME_prior_1_year' THEN CAST(MME_prior_1_year AS DOUBLE) WHEN 'MME_120_2_years' THEN CAST(MME_120_2_years AS DOUBLE) WHEN 'prscbr_last_2_years' THEN CAST(prscbr_last_2_years AS DOUBLE) ELSE CAST(prscrbr_last_180_days AS DOUBLE) END AS value
      FROM patient_features,
           (VALUES ('MME_last_365_days'), ('MME_last_2_years'), ('MME_prior_1_year'), ('MME_120_2_years'), ('prscbr_last_2_years'), ('prscrbr_last_180_days')) AS k(feature))
GROUP BY feature
