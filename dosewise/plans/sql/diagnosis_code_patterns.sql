-- Each listed diagnosis code with its anchored pattern and X count.
WITH
{{claim_steps}}
SELECT DISTINCT ICD_Code, pattern,
       CAST(length(ICD_Code) - length(regexp_replace(ICD_Code, '[Xx]', '', 'g')) AS INTEGER) AS wildcards
FROM dx_patterns
