-- Pearson correlation of every ordered pair of the six features and the label,
-- over rows where both are present; null with a constant side or under two rows.
WITH
{{claim_steps}},
pair_stats AS (
  SELECT
       covar_samp(CAST(MME_last_365_days AS DOUBLE), CAST(MME_last_365_days AS DOUBLE)) FILTER (WHERE MME_last_365_days IS NOT NULL AND MME_last_365_days IS NOT NULL) AS c0,
       stddev_samp(CAST(MME_last_365_days AS DOUBLE)) FILTER (WHERE MME_last_365_days IS NOT NULL AND MME_last_365_days IS NOT NULL) AS sa0,
       stddev_samp(CAST(MME_last_365_days AS DOUBLE)) FILTER (WHERE MME_last_365_days IS NOT NULL AND MME_last_365_days IS NOT NULL) AS sb0,
       covar_samp(CAST(MME_last_365_days AS DOUBLE), CAST(MME_last_2_years AS DOUBLE)) FILTER (WHERE MME_last_365_days IS NOT NULL AND MME_last_2_years IS NOT NULL) AS c1,
       stddev_samp(CAST(MME_last_365_days AS DOUBLE)) FILTER (WHERE MME_last_365_days IS NOT NULL AND MME_last_2_years IS NOT NULL) AS sa1,
       stddev_samp(CAST(MME_last_2_years AS DOUBLE)) FILTER (WHERE MME_last_365_days IS NOT NULL AND MME_last_2_years IS NOT NULL) AS sb1,
       covar_samp(CAST(MME_last_365_days AS DOUBLE), CAST(MME_prior_1_year AS DOUBLE)) FILTER (WHERE MME_last_365_days IS NOT NULL AND MME_prior_1_year IS NOT NULL) AS c2,
       stddev_samp(CAST(MME_last_365_days AS DOUBLE)) FILTER (WHERE MME_last_365_days IS NOT NULL AND MME_prior_1_year IS NOT NULL) AS sa2,
       stddev_samp(CAST(MME_prior_1_year AS DOUBLE)) FILTER (WHERE MME_last_365_days IS NOT NULL AND MME_prior_1_year IS NOT NULL) AS sb2,
       covar_samp(CAST(MME_last_365_days AS DOUBLE), CAST(MME_120_2_years AS DOUBLE)) FILTER (WHERE MME_last_365_days IS NOT NULL AND MME_120_2_years IS NOT NULL) AS c3,
       stddev_samp(CAST(MME_last_365_days AS DOUBLE)) FILTER (WHERE MME_last_365_days IS NOT NULL AND MME_120_2_years IS NOT NULL) AS sa3,
       stddev_samp(CAST(MME_120_2_years AS DOUBLE)) FILTER (WHERE MME_last_365_days IS NOT NULL AND MME_120_2_years IS NOT NULL) AS sb3,
       covar_samp(CAST(MME_last_365_days AS DOUBLE), CAST(prscbr_last_2_years AS DOUBLE)) FILTER (WHERE MME_last_365_days IS NOT NULL AND prscbr_last_2_years IS NOT NULL) AS c4,
       stddev_samp(CAST(MME_last_365_days AS DOUBLE)) FILTER (WHERE MME_last_365_days IS NOT NULL AND prscbr_last_2_years IS NOT NULL) AS sa4,
       stddev_samp(CAST(prscbr_last_2_years AS DOUBLE)) FILTER (WHERE MME_last_365_days IS NOT NULL AND prscbr_last_2_years IS NOT NULL) AS sb4,
       covar_samp(CAST(MME_last_365_days AS DOUBLE), CAST(prscrbr_last_180_days AS DOUBLE)) FILTER (WHERE MME_last_365_days IS NOT NULL AND prscrbr_last_180_days IS NOT NULL) AS c5,
       stddev_samp(CAST(MME_last_365_days AS DOUBLE)) FILTER (WHERE MME_last_365_days IS NOT NULL AND prscrbr_last_180_days IS NOT NULL) AS sa5,
       stddev_samp(CAST(prscrbr_last_180_days AS DOUBLE)) FILTER (WHERE MME_last_365_days IS NOT NULL AND prscrbr_last_180_days IS NOT NULL) AS sb5,
       covar_samp(CAST(MME_last_365_days AS DOUBLE), CAST(oud_label AS DOUBLE)) FILTER (WHERE MME_last_365_days IS NOT NULL AND oud_label IS NOT NULL) AS c6,
       stddev_samp(CAST(MME_last_365_days AS DOUBLE)) FILTER (WHERE MME_last_365_days IS NOT NULL AND oud_label IS NOT NULL) AS sa6,
       stddev_samp(CAST(oud_label AS DOUBLE)) FILTER (WHERE MME_last_365_days IS NOT NULL AND oud_label IS NOT NULL) AS sb6,
       covar_samp(CAST(MME_last_2_years AS DOUBLE), CAST(MME_last_2_years AS DOUBLE)) FILTER (WHERE MME_last_2_years IS NOT NULL AND MME_last_2_years IS NOT NULL) AS c7,
       stddev_samp(CAST(MME_last_2_years AS DOUBLE)) FILTER (WHERE MME_last_2_years IS NOT NULL AND MME_last_2_years IS NOT NULL) AS sa7,
       stddev_samp(CAST(MME_last_2_years AS DOUBLE)) FILTER (WHERE MME_last_2_years IS NOT NULL AND MME_last_2_years IS NOT NULL) AS sb7,
       covar_samp(CAST(MME_last_2_years AS DOUBLE), CAST(MME_prior_1_year AS DOUBLE)) FILTER (WHERE MME_last_2_years IS NOT NULL AND MME_prior_1_year IS NOT NULL) AS c8,
       stddev_samp(CAST(MME_last_2_years AS DOUBLE)) FILTER (WHERE MME_last_2_years IS NOT NULL AND MME_prior_1_year IS NOT NULL) AS sa8,
       stddev_samp(CAST(MME_prior_1_year AS DOUBLE)) FILTER (WHERE MME_last_2_years IS NOT NULL AND MME_prior_1_year IS NOT NULL) AS sb8,
       covar_samp(CAST(MME_last_2_years AS DOUBLE), CAST(MME_120_2_years AS DOUBLE)) FILTER (WHERE MME_last_2_years IS NOT NULL AND MME_120_2_years IS NOT NULL) AS c9,
       stddev_samp(CAST(MME_last_2_years AS DOUBLE)) FILTER (WHERE MME_last_2_years IS NOT NULL AND MME_120_2_years IS NOT NULL) AS sa9,
       stddev_samp(CAST(MME_120_2_years AS DOUBLE)) FILTER (WHERE MME_last_2_years IS NOT NULL AND MME_120_2_years IS NOT NULL) AS sb9,
       covar_samp(CAST(MME_last_2_years AS DOUBLE), CAST(prscbr_last_2_years AS DOUBLE)) FILTER (WHERE MME_last_2_years IS NOT NULL AND prscbr_last_2_years IS NOT NULL) AS c10,
       stddev_samp(CAST(MME_last_2_years AS DOUBLE)) FILTER (WHERE MME_last_2_years IS NOT NULL AND prscbr_last_2_years IS NOT NULL) AS sa10,
       stddev_samp(CAST(prscbr_last_2_years AS DOUBLE)) FILTER (WHERE MME_last_2_years IS NOT NULL AND prscbr_last_2_years IS NOT NULL) AS sb10,
       covar_samp(CAST(MME_last_2_years AS DOUBLE), CAST(prscrbr_last_180_days AS DOUBLE)) FILTER (WHERE MME_last_2_years IS NOT NULL AND prscrbr_last_180_days IS NOT NULL) AS c11,
       stddev_samp(CAST(MME_last_2_years AS DOUBLE)) FILTER (WHERE MME_last_2_years IS NOT NULL AND prscrbr_last_180_days IS NOT NULL) AS sa11,
       stddev_samp(CAST(prscrbr_last_180_days AS DOUBLE)) FILTER (WHERE MME_last_2_years IS NOT NULL AND prscrbr_last_180_days IS NOT NULL) AS sb11,
       covar_samp(CAST(MME_last_2_years AS DOUBLE), CAST(oud_label AS DOUBLE)) FILTER (WHERE MME_last_2_years IS NOT NULL AND oud_label IS NOT NULL) AS c12,
       stddev_samp(CAST(MME_last_2_years AS DOUBLE)) FILTER (WHERE MME_last_2_years IS NOT NULL AND oud_label IS NOT NULL) AS sa12,
       stddev_samp(CAST(oud_label AS DOUBLE)) FILTER (WHERE MME_last_2_years IS NOT NULL AND oud_label IS NOT NULL) AS sb12,
       covar_samp(CAST(MME_prior_1_year AS DOUBLE), CAST(MME_prior_1_year AS DOUBLE)) FILTER (WHERE MME_prior_1_year IS NOT NULL AND MME_prior_1_year IS NOT NULL) AS c13,
       stddev_samp(CAST(MME_prior_1_year AS DOUBLE)) FILTER (WHERE MME_prior_1_year IS NOT NULL AND MME_prior_1_year IS NOT NULL) AS sa13,
       stddev_samp(CAST(MME_prior_1_year AS DOUBLE)) FILTER (WHERE MME_prior_1_year IS NOT NULL AND MME_prior_1_year IS NOT NULL) AS sb13,
       covar_samp(CAST(MME_prior_1_year AS DOUBLE), CAST(MME_120_2_years AS DOUBLE)) FILTER (WHERE MME_prior_1_year IS NOT NULL AND MME_120_2_years IS NOT NULL) AS c14,
       stddev_samp(CAST(MME_prior_1_year AS DOUBLE)) FILTER (WHERE MME_prior_1_year IS NOT NULL AND MME_120_2_years IS NOT NULL) AS sa14,
       stddev_samp(CAST(MME_120_2_years AS DOUBLE)) FILTER (WHERE MME_prior_1_year IS NOT NULL AND MME_120_2_years IS NOT NULL) AS sb14,
       covar_samp(CAST(MME_prior_1_year AS DOUBLE), CAST(prscbr_last_2_years AS DOUBLE)) FILTER (WHERE MME_prior_1_year IS NOT NULL AND prscbr_last_2_years IS NOT NULL) AS c15,
       stddev_samp(CAST(MME_prior_1_year AS DOUBLE)) FILTER (WHERE MME_prior_1_year IS NOT NULL AND prscbr_last_2_years IS NOT NULL) AS sa15,
       stddev_samp(CAST(prscbr_last_2_years AS DOUBLE)) FILTER (WHERE MME_prior_1_year IS NOT NULL AND prscbr_last_2_years IS NOT NULL) AS sb15,
       covar_samp(CAST(MME_prior_1_year AS DOUBLE), CAST(prscrbr_last_180_days AS DOUBLE)) FILTER (WHERE MME_prior_1_year IS NOT NULL AND prscrbr_last_180_days IS NOT NULL) AS c16,
       stddev_samp(CAST(MME_prior_1_year AS DOUBLE)) FILTER (WHERE MME_prior_1_year IS NOT NULL AND prscrbr_last_180_days IS NOT NULL) AS sa16,
       stddev_samp(CAST(prscrbr_last_180_days AS DOUBLE)) FILTER (WHERE MME_prior_1_year IS NOT NULL AND prscrbr_last_180_days IS NOT NULL) AS sb16,
       covar_samp(CAST(MME_prior_1_year AS DOUBLE), CAST(oud_label AS DOUBLE)) FILTER (WHERE MME_prior_1_year IS NOT NULL AND oud_label IS NOT NULL) AS c17,
       stddev_samp(CAST(MME_prior_1_year AS DOUBLE)) FILTER (WHERE MME_prior_1_year IS NOT NULL AND oud_label IS NOT NULL) AS sa17,
       stddev_samp(CAST(oud_label AS DOUBLE)) FILTER (WHERE MME_prior_1_year IS NOT NULL AND oud_label IS NOT NULL) AS sb17,
       covar_samp(CAST(MME_120_2_years AS DOUBLE), CAST(MME_120_2_years AS DOUBLE)) FILTER (WHERE MME_120_2_years IS NOT NULL AND MME_120_2_years IS NOT NULL) AS c18,
       stddev_samp(CAST(MME_120_2_years AS DOUBLE)) FILTER (WHERE MME_120_2_years IS NOT NULL AND MME_120_2_years IS NOT NULL) AS sa18,
       stddev_samp(CAST(MME_120_2_years AS DOUBLE)) FILTER (WHERE MME_120_2_years IS NOT NULL AND MME_120_2_years IS NOT NULL) AS sb18,
       covar_samp(CAST(MME_120_2_years AS DOUBLE), CAST(prscbr_last_2_years AS DOUBLE)) FILTER (WHERE MME_120_2_years IS NOT NULL AND prscbr_last_2_years IS NOT NULL) AS c19,
       stddev_samp(CAST(MME_120_2_years AS DOUBLE)) FILTER (WHERE MME_120_2_years IS NOT NULL AND prscbr_last_2_years IS NOT NULL) AS sa19,
       stddev_samp(CAST(prscbr_last_2_years AS DOUBLE)) FILTER (WHERE MME_120_2_years IS NOT NULL AND prscbr_last_2_years IS NOT NULL) AS sb19,
       covar_samp(CAST(MME_120_2_years AS DOUBLE), CAST(prscrbr_last_180_days AS DOUBLE)) FILTER (WHERE MME_120_2_years IS NOT NULL AND prscrbr_last_180_days IS NOT NULL) AS c20,
       stddev_samp(CAST(MME_120_2_years AS DOUBLE)) FILTER (WHERE MME_120_2_years IS NOT NULL AND prscrbr_last_180_days IS NOT NULL) AS sa20,
       stddev_samp(CAST(prscrbr_last_180_days AS DOUBLE)) FILTER (WHERE MME_120_2_years IS NOT NULL AND prscrbr_last_180_days IS NOT NULL) AS sb20,
       covar_samp(CAST(MME_120_2_years AS DOUBLE), CAST(oud_label AS DOUBLE)) FILTER (WHERE MME_120_2_years IS NOT NULL AND oud_label IS NOT NULL) AS c21,
       stddev_samp(CAST(MME_120_2_years AS DOUBLE)) FILTER (WHERE MME_120_2_years IS NOT NULL AND oud_label IS NOT NULL) AS sa21,
       stddev_samp(CAST(oud_label AS DOUBLE)) FILTER (WHERE MME_120_2_years IS NOT NULL AND oud_label IS NOT NULL) AS sb21,
       covar_samp(CAST(prscbr_last_2_years AS DOUBLE), CAST(prscbr_last_2_years AS DOUBLE)) FILTER (WHERE prscbr_last_2_years IS NOT NULL AND prscbr_last_2_years IS NOT NULL) AS c22,
       stddev_samp(CAST(prscbr_last_2_years AS DOUBLE)) FILTER (WHERE prscbr_last_2_years IS NOT NULL AND prscbr_last_2_years IS NOT NULL) AS sa22,
       stddev_samp(CAST(prscbr_last_2_years AS DOUBLE)) FILTER (WHERE prscbr_last_2_years IS NOT NULL AND prscbr_last_2_years IS NOT NULL) AS sb22,
       covar_samp(CAST(prscbr_last_2_years AS DOUBLE), CAST(prscrbr_last_180_days AS DOUBLE)) FILTER (WHERE prscbr_last_2_years IS NOT NULL AND prscrbr_last_180_days IS NOT NULL) AS c23,
       stddev_samp(CAST(prscbr_last_2_years AS DOUBLE)) FILTER (WHERE prscbr_last_2_years IS NOT NULL AND prscrbr_last_180_days IS NOT NULL) AS sa23,
       stddev_samp(CAST(prscrbr_last_180_days AS DOUBLE)) FILTER (WHERE prscbr_last_2_years IS NOT NULL AND prscrbr_last_180_days IS NOT NULL) AS sb23,
       covar_samp(CAST(prscbr_last_2_years AS DOUBLE), CAST(oud_label AS DOUBLE)) FILTER (WHERE prscbr_last_2_years IS NOT NULL AND oud_label IS NOT NULL) AS c24,
       stddev_samp(CAST(prscbr_last_2_years AS DOUBLE)) FILTER (WHERE prscbr_last_2_years IS NOT NULL AND oud_label IS NOT NULL) AS sa24,
       stddev_samp(CAST(oud_label AS DOUBLE)) FILTER (WHERE prscbr_last_2_years IS NOT NULL AND oud_label IS NOT NULL) AS sb24,
       covar_samp(CAST(prscrbr_last_180_days AS DOUBLE), CAST(prscrbr_last_180_days AS DOUBLE)) FILTER (WHERE prscrbr_last_180_days IS NOT NULL AND prscrbr_last_180_days IS NOT NULL) AS c25,
       stddev_samp(CAST(prscrbr_last_180_days AS DOUBLE)) FILTER (WHERE prscrbr_last_180_days IS NOT NULL AND prscrbr_last_180_days IS NOT NULL) AS sa25,
       stddev_samp(CAST(prscrbr_last_180_days AS DOUBLE)) FILTER (WHERE prscrbr_last_180_days IS NOT NULL AND prscrbr_last_180_days IS NOT NULL) AS sb25,
       covar_samp(CAST(prscrbr_last_180_days AS DOUBLE), CAST(oud_label AS DOUBLE)) FILTER (WHERE prscrbr_last_180_days IS NOT NULL AND oud_label IS NOT NULL) AS c26,
       stddev_samp(CAST(prscrbr_last_180_days AS DOUBLE)) FILTER (WHERE prscrbr_last_180_days IS NOT NULL AND oud_label IS NOT NULL) AS sa26,
       stddev_samp(CAST(oud_label AS DOUBLE)) FILTER (WHERE prscrbr_last_180_days IS NOT NULL AND oud_label IS NOT NULL) AS sb26,
       covar_samp(CAST(oud_label AS DOUBLE), CAST(oud_label AS DOUBLE)) FILTER (WHERE oud_label IS NOT NULL AND oud_label IS NOT NULL) AS c27,
       stddev_samp(CAST(oud_label AS DOUBLE)) FILTER (WHERE oud_label IS NOT NULL AND oud_label IS NOT NULL) AS sa27,
       stddev_samp(CAST(oud_label AS DOUBLE)) FILTER (WHERE oud_label IS NOT NULL AND oud_label IS NOT NULL) AS sb27
  FROM labeled
)
SELECT unnest([
  {'a': 'MME_last_365_days', 'b': 'MME_last_365_days', 'r': CASE WHEN sa0 > 0 AND sb0 > 0 THEN c0 / (sa0 * sb0) END},
  {'a': 'MME_last_365_days', 'b': 'MME_last_2_years', 'r': CASE WHEN sa1 > 0 AND sb1 > 0 THEN c1 / (sa1 * sb1) END},
  {'a': 'MME_last_2_years', 'b': 'MME_last_365_days', 'r': CASE WHEN sa1 > 0 AND sb1 > 0 THEN c1 / (sa1 * sb1) END},
  {'a': 'MME_last_365_days', 'b': 'MME_prior_1_year', 'r': CASE WHEN sa2 > 0 AND sb2 > 0 THEN c2 / (sa2 * sb2) END},
  {'a': 'MME_prior_1_year', 'b': 'MME_last_365_days', 'r': CASE WHEN sa2 > 0 AND sb2 > 0 THEN c2 / (sa2 * sb2) END},
  {'a': 'MME_last_365_days', 'b': 'MME_120_2_years', 'r': CASE WHEN sa3 > 0 AND sb3 > 0 THEN c3 / (sa3 * sb3) END},
  {'a': 'MME_120_2_years', 'b': 'MME_last_365_days', 'r': CASE WHEN sa3 > 0 AND sb3 > 0 THEN c3 / (sa3 * sb3) END},
  {'a': 'MME_last_365_days', 'b': 'prscbr_last_2_years', 'r': CASE WHEN sa4 > 0 AND sb4 > 0 THEN c4 / (sa4 * sb4) END},
  {'a': 'prscbr_last_2_years', 'b': 'MME_last_365_days', 'r': CASE WHEN sa4 > 0 AND sb4 > 0 THEN c4 / (sa4 * sb4) END},
  {'a': 'MME_last_365_days', 'b': 'prscrbr_last_180_days', 'r': CASE WHEN sa5 > 0 AND sb5 > 0 THEN c5 / (sa5 * sb5) END},
  {'a': 'prscrbr_last_180_days', 'b': 'MME_last_365_days', 'r': CASE WHEN sa5 > 0 AND sb5 > 0 THEN c5 / (sa5 * sb5) END},
  {'a': 'MME_last_365_days', 'b': 'oud_label', 'r': CASE WHEN sa6 > 0 AND sb6 > 0 THEN c6 / (sa6 * sb6) END},
  {'a': 'oud_label', 'b': 'MME_last_365_days', 'r': CASE WHEN sa6 > 0 AND sb6 > 0 THEN c6 / (sa6 * sb6) END},
  {'a': 'MME_last_2_years', 'b': 'MME_last_2_years', 'r': CASE WHEN sa7 > 0 AND sb7 > 0 THEN c7 / (sa7 * sb7) END},
  {'a': 'MME_last_2_years', 'b': 'MME_prior_1_year', 'r': CASE WHEN sa8 > 0 AND sb8 > 0 THEN c8 / (sa8 * sb8) END},
  {'a': 'MME_prior_1_year', 'b': 'MME_last_2_years', 'r': CASE WHEN sa8 > 0 AND sb8 > 0 THEN c8 / (sa8 * sb8) END},
  {'a': 'MME_last_2_years', 'b': 'MME_120_2_years', 'r': CASE WHEN sa9 > 0 AND sb9 > 0 THEN c9 / (sa9 * sb9) END},
  {'a': 'MME_120_2_years', 'b': 'MME_last_2_years', 'r': CASE WHEN sa9 > 0 AND sb9 > 0 THEN c9 / (sa9 * sb9) END},
  {'a': 'MME_last_2_years', 'b': 'prscbr_last_2_years', 'r': CASE WHEN sa10 > 0 AND sb10 > 0 THEN c10 / (sa10 * sb10) END},
  {'a': 'prscbr_last_2_years', 'b': 'MME_last_2_years', 'r': CASE WHEN sa10 > 0 AND sb10 > 0 THEN c10 / (sa10 * sb10) END},
  {'a': 'MME_last_2_years', 'b': 'prscrbr_last_180_days', 'r': CASE WHEN sa11 > 0 AND sb11 > 0 THEN c11 / (sa11 * sb11) END},
  {'a': 'prscrbr_last_180_days', 'b': 'MME_last_2_years', 'r': CASE WHEN sa11 > 0 AND sb11 > 0 THEN c11 / (sa11 * sb11) END},
  {'a': 'MME_last_2_years', 'b': 'oud_label', 'r': CASE WHEN sa12 > 0 AND sb12 > 0 THEN c12 / (sa12 * sb12) END},
  {'a': 'oud_label', 'b': 'MME_last_2_years', 'r': CASE WHEN sa12 > 0 AND sb12 > 0 THEN c12 / (sa12 * sb12) END},
  {'a': 'MME_prior_1_year', 'b': 'MME_prior_1_year', 'r': CASE WHEN sa13 > 0 AND sb13 > 0 THEN c13 / (sa13 * sb13) END},
  {'a': 'MME_prior_1_year', 'b': 'MME_120_2_years', 'r': CASE WHEN sa14 > 0 AND sb14 > 0 THEN c14 / (sa14 * sb14) END},
  {'a': 'MME_120_2_years', 'b': 'MME_prior_1_year', 'r': CASE WHEN sa14 > 0 AND sb14 > 0 THEN c14 / (sa14 * sb14) END},
  {'a': 'MME_prior_1_year', 'b': 'prscbr_last_2_years', 'r': CASE WHEN sa15 > 0 AND sb15 > 0 THEN c15 / (sa15 * sb15) END},
  {'a': 'prscbr_last_2_years', 'b': 'MME_prior_1_year', 'r': CASE WHEN sa15 > 0 AND sb15 > 0 THEN c15 / (sa15 * sb15) END},
  {'a': 'MME_prior_1_year', 'b': 'prscrbr_last_180_days', 'r': CASE WHEN sa16 > 0 AND sb16 > 0 THEN c16 / (sa16 * sb16) END},
  {'a': 'prscrbr_last_180_days', 'b': 'MME_prior_1_year', 'r': CASE WHEN sa16 > 0 AND sb16 > 0 THEN c16 / (sa16 * sb16) END},
  {'a': 'MME_prior_1_year', 'b': 'oud_label', 'r': CASE WHEN sa17 > 0 AND sb17 > 0 THEN c17 / (sa17 * sb17) END},
  {'a': 'oud_label', 'b': 'MME_prior_1_year', 'r': CASE WHEN sa17 > 0 AND sb17 > 0 THEN c17 / (sa17 * sb17) END},
  {'a': 'MME_120_2_years', 'b': 'MME_120_2_years', 'r': CASE WHEN sa18 > 0 AND sb18 > 0 THEN c18 / (sa18 * sb18) END},
  {'a': 'MME_120_2_years', 'b': 'prscbr_last_2_years', 'r': CASE WHEN sa19 > 0 AND sb19 > 0 THEN c19 / (sa19 * sb19) END},
  {'a': 'prscbr_last_2_years', 'b': 'MME_120_2_years', 'r': CASE WHEN sa19 > 0 AND sb19 > 0 THEN c19 / (sa19 * sb19) END},
  {'a': 'MME_120_2_years', 'b': 'prscrbr_last_180_days', 'r': CASE WHEN sa20 > 0 AND sb20 > 0 THEN c20 / (sa20 * sb20) END},
  {'a': 'prscrbr_last_180_days', 'b': 'MME_120_2_years', 'r': CASE WHEN sa20 > 0 AND sb20 > 0 THEN c20 / (sa20 * sb20) END},
  {'a': 'MME_120_2_years', 'b': 'oud_label', 'r': CASE WHEN sa21 > 0 AND sb21 > 0 THEN c21 / (sa21 * sb21) END},
  {'a': 'oud_label', 'b': 'MME_120_2_years', 'r': CASE WHEN sa21 > 0 AND sb21 > 0 THEN c21 / (sa21 * sb21) END},
  {'a': 'prscbr_last_2_years', 'b': 'prscbr_last_2_years', 'r': CASE WHEN sa22 > 0 AND sb22 > 0 THEN c22 / (sa22 * sb22) END},
  {'a': 'prscbr_last_2_years', 'b': 'prscrbr_last_180_days', 'r': CASE WHEN sa23 > 0 AND sb23 > 0 THEN c23 / (sa23 * sb23) END},
  {'a': 'prscrbr_last_180_days', 'b': 'prscbr_last_2_years', 'r': CASE WHEN sa23 > 0 AND sb23 > 0 THEN c23 / (sa23 * sb23) END},
  {'a': 'prscbr_last_2_years', 'b': 'oud_label', 'r': CASE WHEN sa24 > 0 AND sb24 > 0 THEN c24 / (sa24 * sb24) END},
  {'a': 'oud_label', 'b': 'prscbr_last_2_years', 'r': CASE WHEN sa24 > 0 AND sb24 > 0 THEN c24 / (sa24 * sb24) END},
  {'a': 'prscrbr_last_180_days', 'b': 'prscrbr_last_180_days', 'r': CASE WHEN sa25 > 0 AND sb25 > 0 THEN c25 / (sa25 * sb25) END},
  {'a': 'prscrbr_last_180_days', 'b': 'oud_label', 'r': CASE WHEN sa26 > 0 AND sb26 > 0 THEN c26 / (sa26 * sb26) END},
  {'a': 'oud_label', 'b': 'prscrbr_last_180_days', 'r': CASE WHEN sa26 > 0 AND sb26 > 0 THEN c26 / (sa26 * sb26) END},
  {'a': 'oud_label', 'b': 'oud_label', 'r': CASE WHEN sa27 > 0 AND sb27 > 0 THEN c27 / (sa27 * sb27) END}
], recursive := true) FROM pair_stats
