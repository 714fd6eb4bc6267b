-- Earliest listed diagnosis event of each patient.
WITH
{{claim_steps}}
SELECT * FROM diagnosed_patients
