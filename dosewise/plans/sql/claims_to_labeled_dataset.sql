-- Patient features with the 0/1 outcome label.
WITH
{{claim_steps}}
SELECT * FROM labeled
