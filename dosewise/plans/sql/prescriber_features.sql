-- Per-patient distinct prescribers in 180 days and 2 years.
WITH
{{claim_steps}}
SELECT * FROM prescriber_features
