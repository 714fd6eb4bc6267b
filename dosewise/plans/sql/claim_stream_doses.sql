-- Doses of the claim stream once every line has arrived: the same rows as the batch doses table.
WITH
{{claim_steps}}
SELECT * FROM doses
