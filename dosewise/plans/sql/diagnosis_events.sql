-- Claim lines with a diagnosis value matching a listed code.
WITH
{{claim_steps}}
SELECT * FROM diagnosis_events
