-- Patient features with empty outcome columns.
WITH
{{claim_steps}}
SELECT *, 0 AS oud_label, 0 AS num_oud_events, CAST(NULL AS DATE) AS first_oud_date,
       CAST(NULL AS DATE) AS latest_oud_date
FROM patient_features
