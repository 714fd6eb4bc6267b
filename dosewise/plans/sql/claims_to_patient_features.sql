-- Dose and prescriber features of patients with one anchor date.
WITH
{{claim_steps}}
SELECT * FROM patient_features
