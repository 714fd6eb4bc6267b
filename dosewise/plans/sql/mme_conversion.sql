-- Deduplicated valid same-day opioid fills with strength and MME.
WITH
{{claim_steps}}
SELECT * FROM converted
