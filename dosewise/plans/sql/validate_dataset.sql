-- Checks of the labeled dataset: required columns (all present in the labeled table), the label's
-- type and values, negative feature values and repeated patient keys.
WITH
{{claim_steps}},
labeled_rows AS MATERIALIZED (SELECT * FROM labeled),
label_stats AS (
  SELECT array_to_string(list_sort(list_distinct(
           list(CAST(oud_label AS VARCHAR)) FILTER (WHERE oud_label IS NOT NULL))), ',') AS labels,
    count(*) FILTER (WHERE MME_last_365_days < 0) AS neg_0,
    count(*) FILTER (WHERE MME_last_2_years < 0) AS neg_1,
    count(*) FILTER (WHERE MME_prior_1_year < 0) AS neg_2,
    count(*) FILTER (WHERE MME_120_2_years < 0) AS neg_3,
    count(*) FILTER (WHERE prscbr_last_2_years < 0) AS neg_4,
    count(*) FILTER (WHERE prscrbr_last_180_days < 0) AS neg_5
  FROM labeled_rows
),
repeats AS (
  SELECT CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS extra
  FROM (SELECT pat_id, count(*) AS n FROM labeled_rows GROUP BY pat_id)
)
SELECT * FROM (VALUES
    ('required_column', 'pat_id', 'present', true, 'error'),
    ('required_column', 'most_recent_date', 'present', true, 'error'),
    ('required_column', 'MME_last_365_days', 'present', true, 'error'),
    ('required_column', 'MME_last_2_years', 'present', true, 'error'),
    ('required_column', 'MME_prior_1_year', 'present', true, 'error'),
    ('required_column', 'MME_120_2_years', 'present', true, 'error'),
    ('required_column', 'prscbr_last_2_years', 'present', true, 'error'),
    ('required_column', 'prscrbr_last_180_days', 'present', true, 'error'),
    ('required_column', 'oud_label', 'present', true, 'error')
  ) AS r("check", "column", observed, passed, severity)
UNION ALL
SELECT 'label_integer', NULL, 'int', true, 'warning'
UNION ALL
SELECT 'label_values', NULL, labels, labels = '0,1', 'warning' FROM label_stats
UNION ALL
SELECT unnest([
    {'check': 'non_negative', 'column': 'MME_last_365_days', 'observed': CAST(neg_0 AS VARCHAR), 'passed': neg_0 = 0, 'severity': 'warning'},
    {'check': 'non_negative', 'column': 'MME_last_2_years', 'observed': CAST(neg_1 AS VARCHAR), 'passed': neg_1 = 0, 'severity': 'warning'},
    {'check': 'non_negative', 'column': 'MME_prior_1_year', 'observed': CAST(neg_2 AS VARCHAR), 'passed': neg_2 = 0, 'severity': 'warning'},
    {'check': 'non_negative', 'column': 'MME_120_2_years', 'observed': CAST(neg_3 AS VARCHAR), 'passed': neg_3 = 0, 'severity': 'warning'},
    {'check': 'non_negative', 'column': 'prscbr_last_2_years', 'observed': CAST(neg_4 AS VARCHAR), 'passed': neg_4 = 0, 'severity': 'warning'},
    {'check': 'non_negative', 'column': 'prscrbr_last_180_days', 'observed': CAST(neg_5 AS VARCHAR), 'passed': neg_5 = 0, 'severity': 'warning'}
  ], recursive := true) FROM label_stats
UNION ALL
SELECT 'unique_key', NULL, CAST(extra AS VARCHAR), extra = 0, 'warning' FROM repeats
