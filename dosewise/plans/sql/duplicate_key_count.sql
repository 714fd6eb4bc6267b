-- Rows beyond the first per key of the feature and labeled tables.
WITH
{{claim_steps}}
SELECT 'features' AS "table", 'pat_id' AS key, count(*) - count(DISTINCT pat_id) AS extra FROM patient_features
UNION ALL SELECT 'features', 'pat_id,most_recent_date',
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT pat_id, most_recent_date FROM patient_features)) FROM patient_features
UNION ALL SELECT 'labeled', 'pat_id', count(*) - count(DISTINCT pat_id) FROM labeled
