-- Feature means among cases and controls and their ratio.
WITH
{{claim_steps}}
SELECT feature, case_mean, control_mean,
       CASE WHEN case_mean IS NOT NULL THEN case_mean / greatest(control_mean, 0.001) END AS ratio
FROM (SELECT feature, avg(value) FILTER (WHERE oud_label = 1) AS case_mean,
             avg(value) FILTER (WHERE oud_label = 0) AS control_mean
      FROM (SELECT oud_label, k.feature,
                   CASE k.feature WHEN 'MME_last_365_days' THEN CAST(MME_last_365_days AS DOUBLE) WHEN 'MME_last_2_years' THEN CAST(MME_last_2_years AS DOUBLE) WHEN 'MME_prior_1_year' THEN CAST(MME_prior_1_year AS DOUBLE) WHEN 'MME_120_2_years' THEN CAST(MME_120_2_years AS DOUBLE) WHEN 'prscbr_last_2_years' THEN CAST(prscbr_last_2_years AS DOUBLE) ELSE CAST(prscrbr_last_180_days AS DOUBLE) END AS value
            FROM labeled,
                 (VALUES ('MME_last_365_days'), ('MME_last_2_years'), ('MME_prior_1_year'), ('MME_120_2_years'), ('prscbr_last_2_years'), ('prscrbr_last_180_days')) AS k(feature))
      GROUP BY feature)
