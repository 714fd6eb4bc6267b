-- Lines, bytes and wrong-width lines of every raw claim file.
WITH
{{claim_steps}}
SELECT c.part_file, c.claim_year, c.part_file LIKE '%.csv' AS is_part, count(*) AS lines,
       sum(strlen(c.line) + 1)::BIGINT AS bytes,
       count(*) FILTER (WHERE len(string_split(c.line, '|'))
                              <> len(coalesce(h.names, (SELECT names FROM fallback_layout)))) AS wrong_width
FROM (SELECT part_file, line,
             CAST(nullif(regexp_extract(part_file, 'claims_([0-9]{4})', 1), '') AS INTEGER) AS claim_year
      FROM claim_lines) c
LEFT JOIN hdr h ON c.claim_year = h.claim_year
GROUP BY c.part_file, c.claim_year
