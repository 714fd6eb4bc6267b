-- Opioid codes on valid same-day fills missing from the strength table.
WITH
{{claim_steps}}
SELECT claim_year, ndc, count(*) AS fills FROM unique_fills
WHERE ndc NOT IN (SELECT NDC FROM drug_strengths WHERE NDC IS NOT NULL)
GROUP BY claim_year, ndc
