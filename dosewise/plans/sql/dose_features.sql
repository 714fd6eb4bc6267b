-- Per-patient dose sums and high-dose fill count back from the latest fill.
WITH
{{claim_steps}}
SELECT * FROM dose_features
