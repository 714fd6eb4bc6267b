-- Positive doses with daily MME, at most 400.
WITH
{{claim_steps}}
SELECT * FROM doses
