-- Old ledger codes and newly unmatched codes, each once.
WITH
{{claim_steps}}
SELECT ndc, bool_or(old) AS from_ledger FROM (
  SELECT CASE WHEN regexp_full_match(c, '[0-9]+') AND length(c) < 11 THEN lpad(c, 11, '0') ELSE c END AS ndc,
         true AS old
  FROM (SELECT regexp_replace(line, '^\s+|\s+$', '', 'g') AS c FROM unmatched_ndc_ledger) WHERE c <> ''
  UNION ALL
  SELECT DISTINCT ndc, false FROM unique_fills
  WHERE ndc NOT IN (SELECT NDC FROM drug_strengths WHERE NDC IS NOT NULL))
GROUP BY ndc
