-- Null count and share of every column of the labeled dataset.
WITH
{{claim_steps}},
per_column AS (
  SELECT count(*) AS total, unnest([
  {'column': 'pat_id', 'nulls': count(*) FILTER (WHERE pat_id IS NULL)},
  {'column': 'most_recent_date', 'nulls': count(*) FILTER (WHERE most_recent_date IS NULL)},
  {'column': 'MME_last_365_days', 'nulls': count(*) FILTER (WHERE MME_last_365_days IS NULL)},
  {'column': 'MME_last_2_years', 'nulls': count(*) FILTER (WHERE MME_last_2_years IS NULL)},
  {'column': 'MME_prior_1_year', 'nulls': count(*) FILTER (WHERE MME_prior_1_year IS NULL)},
  {'column': 'MME_120_2_years', 'nulls': count(*) FILTER (WHERE MME_120_2_years IS NULL)},
  {'column': 'start_date_180_days', 'nulls': count(*) FILTER (WHERE start_date_180_days IS NULL)},
  {'column': 'start_date_2_years', 'nulls': count(*) FILTER (WHERE start_date_2_years IS NULL)},
  {'column': 'prscbr_last_2_years', 'nulls': count(*) FILTER (WHERE prscbr_last_2_years IS NULL)},
  {'column': 'prscrbr_last_180_days', 'nulls': count(*) FILTER (WHERE prscrbr_last_180_days IS NULL)},
  {'column': 'oud_label', 'nulls': count(*) FILTER (WHERE oud_label IS NULL)},
  {'column': 'oud_icd_codes', 'nulls': count(*) FILTER (WHERE oud_icd_codes IS NULL)},
  {'column': 'first_oud_date', 'nulls': count(*) FILTER (WHERE first_oud_date IS NULL)}
  ], recursive := true)
  FROM labeled
)
SELECT "column", nulls, CASE WHEN total = 0 THEN 0.0 ELSE nulls * 100.0 / total END AS percent
FROM per_column
