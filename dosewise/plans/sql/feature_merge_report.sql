-- Counts of the merge of dose and prescriber features.
WITH
{{claim_steps}}
SELECT metric, value FROM (
  SELECT 1 AS k, 'dose_patients' AS metric, (SELECT count(*) FROM dose_features) AS value
  UNION ALL SELECT 2, 'prescriber_patients', (SELECT count(*) FROM prescriber_features)
  UNION ALL SELECT 3, 'common_patients', (SELECT count(*) FROM dose_features d JOIN prescriber_features p ON d.pat_id = p.pat_id)
  UNION ALL SELECT 4, 'merged_rows', (SELECT count(*) FROM patient_features)
  UNION ALL SELECT 5, 'dropped_by_anchor', (SELECT count(*) FROM dose_features d JOIN prescriber_features p ON d.pat_id = p.pat_id) - (SELECT count(*) FROM patient_features)
  UNION ALL SELECT 6, 'prescriber_only', (SELECT count(*) FROM prescriber_features WHERE pat_id NOT IN (SELECT pat_id FROM dose_features))
  UNION ALL SELECT 7, 'dose_only', (SELECT count(*) FROM dose_features WHERE pat_id NOT IN (SELECT pat_id FROM prescriber_features))
  UNION ALL SELECT 8, 'duplicate_keys', (SELECT count(*) - count(DISTINCT (pat_id, most_recent_date)) FROM patient_features))
ORDER BY k
