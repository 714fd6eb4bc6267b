-- Field layout of every load year found in claim file paths.
WITH
{{claim_steps}}
SELECT y.claim_year,
       CAST(generate_subscripts(coalesce(h.names, (SELECT names FROM fallback_layout)), 1) AS INTEGER) AS position,
       unnest(coalesce(h.names, (SELECT names FROM fallback_layout))) AS name,
       h.names IS NOT NULL AS from_header
FROM (SELECT DISTINCT CAST(regexp_extract(part_file, 'claims_([0-9]{4})', 1) AS INTEGER) AS claim_year
      FROM claim_lines WHERE regexp_matches(part_file, 'claims_[0-9]{4}')) y
LEFT JOIN hdr h ON y.claim_year = h.claim_year
