-- Dose band of each patient's 365-day dose.
WITH
{{claim_steps}}
SELECT pat_id, MME_last_365_days,
       CASE WHEN MME_last_365_days IS NULL THEN NULL WHEN MME_last_365_days <= 50 THEN 'Low'
            WHEN MME_last_365_days <= 90 THEN 'Medium' WHEN MME_last_365_days <= 120 THEN 'High'
            ELSE 'Very High' END AS MME_category
FROM patient_features
