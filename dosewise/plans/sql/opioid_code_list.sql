-- Distinct opioid codes of the code list file.
WITH
{{claim_steps}}
SELECT ndc FROM opioid_codes
