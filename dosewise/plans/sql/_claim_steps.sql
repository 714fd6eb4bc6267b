-- Shared steps of the claim queries: parse each load year's lines with its own
-- header (or the fallback layout), keep opioid fills, deduplicate them per
-- year, join the first strength row of each code, and build doses and the
-- per-patient features from them.
hdr AS (
  SELECT CAST(regexp_extract(header_file, 'header_claims_([0-9]{4})', 1) AS INTEGER) AS claim_year,
         list_transform(string_split(split_part(header_text, chr(10), 1), '|'),
                        lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) AS names
  FROM claim_headers
  WHERE regexp_matches(header_file, 'header_claims_[0-9]{4}')
),
claim_part_lines AS (
  SELECT CAST(nullif(regexp_extract(part_file, 'claims_([0-9]{4})', 1), '') AS INTEGER) AS claim_year,
         part_file, line, string_split(line, '|') AS f, row_number() OVER () AS rid
  FROM claim_lines
  WHERE part_file LIKE '%.csv'
),
-- Field names, in order, of years without a header file.
fallback_layout AS (
  SELECT ['pat_id', 'claimno', 'linenum', 'rectype', 'tos_flag', 'pos', 'conf_num', 'patstat', 'billtype', 'ndc', 'from_dt', 'to_dt', 'diag1', 'diag2', 'diag3', 'diag4', 'diag5', 'proc1', 'proc2', 'dayssup', 'qty', 'copay', 'pay_typ', 'prscbr_id', 'prscbr_gender', 'prscbr_yob', 'prscbr_zip3', 'specialty', 'pharm_blk', 'pharm_zip3'] AS names
),
laid AS (
  SELECT l.claim_year, l.part_file, l.line, l.f, l.rid,
         coalesce(h.names, (SELECT names FROM fallback_layout)) AS names
  FROM claim_part_lines l LEFT JOIN hdr h ON l.claim_year = h.claim_year
),
parsed AS (
  SELECT claim_year, part_file, f, names, rid,
    nullif(f[list_position(names, 'pat_id')], '') AS pat_id,
    nullif(f[list_position(names, 'claimno')], '') AS claimno,
    nullif(f[list_position(names, 'linenum')], '') AS linenum,
    nullif(f[list_position(names, 'rectype')], '') AS rectype,
    nullif(f[list_position(names, 'tos_flag')], '') AS tos_flag,
    nullif(f[list_position(names, 'pos')], '') AS pos,
    nullif(f[list_position(names, 'conf_num')], '') AS conf_num,
    nullif(f[list_position(names, 'patstat')], '') AS patstat,
    nullif(f[list_position(names, 'billtype')], '') AS billtype,
    nullif(f[list_position(names, 'ndc')], '') AS ndc,
    nullif(f[list_position(names, 'from_dt')], '') AS from_dt,
    nullif(f[list_position(names, 'to_dt')], '') AS to_dt,
    nullif(f[list_position(names, 'diag1')], '') AS diag1,
    nullif(f[list_position(names, 'diag2')], '') AS diag2,
    nullif(f[list_position(names, 'diag3')], '') AS diag3,
    nullif(f[list_position(names, 'diag4')], '') AS diag4,
    nullif(f[list_position(names, 'diag5')], '') AS diag5,
    nullif(f[list_position(names, 'proc1')], '') AS proc1,
    nullif(f[list_position(names, 'proc2')], '') AS proc2,
    nullif(f[list_position(names, 'dayssup')], '') AS dayssup,
    nullif(f[list_position(names, 'qty')], '') AS qty,
    nullif(f[list_position(names, 'copay')], '') AS copay,
    nullif(f[list_position(names, 'pay_typ')], '') AS pay_typ,
    nullif(f[list_position(names, 'prscbr_id')], '') AS prscbr_id,
    nullif(f[list_position(names, 'prscbr_gender')], '') AS prscbr_gender,
    nullif(f[list_position(names, 'prscbr_yob')], '') AS prscbr_yob,
    nullif(f[list_position(names, 'prscbr_zip3')], '') AS prscbr_zip3,
    nullif(f[list_position(names, 'specialty')], '') AS specialty,
    nullif(f[list_position(names, 'pharm_blk')], '') AS pharm_blk,
    nullif(f[list_position(names, 'pharm_zip3')], '') AS pharm_zip3,
    nullif(f[list_position(names, 'daw')], '') AS daw,
    nullif(f[list_position(names, 'allowed')], '') AS allowed,
    nullif(f[list_position(names, 'paid')], '') AS paid,
    nullif(f[list_position(names, 'formulary')], '') AS formulary,
    nullif(f[list_position(names, 'mail_order')], '') AS mail_order,
    nullif(f[list_position(names, 'refill_num')], '') AS refill_num,
    nullif(f[list_position(names, 'icd_flag')], '') AS icd_flag
  FROM laid
  WHERE len(f) = len(names)
),
opioid_codes AS (
  SELECT DISTINCT code AS ndc FROM (
    SELECT regexp_replace(tok, '^[\s''"]+|[\s''"]+$', '', 'g') AS code
    FROM (SELECT unnest(string_split(text, ',')) AS tok FROM ndc_code_file))
  WHERE code <> ''
),
opioid_fills AS (
  SELECT * FROM parsed WHERE ndc IN (SELECT ndc FROM opioid_codes)
),
same_day AS (
  SELECT *, TRY_CAST(dayssup AS DOUBLE) AS dayssup_num,
         list_concat(f[1:list_position(names, 'dayssup') - 1],
                     f[list_position(names, 'dayssup') + 1:]) AS other_fields
  FROM opioid_fills
  WHERE from_dt IS NOT NULL AND from_dt = to_dt
),
unique_fills AS (
  SELECT DISTINCT ON (claim_year, other_fields, dayssup_num) * FROM same_day
),
first_strength AS (
  SELECT NDC AS ndc, arg_min_null(NUMERATOR_VALUE, row_no) AS numerator_value,
         arg_min_null(MME_CONVERSION_FACTOR, row_no) AS mme_conversion_factor
  FROM drug_strengths WHERE NDC IS NOT NULL GROUP BY NDC
),
converted AS (
  SELECT u.claim_year, u.pat_id, u.claimno, u.linenum, u.ndc, u.from_dt, u.to_dt,
         u.dayssup_num AS dayssup, u.prscbr_id, s.numerator_value, s.mme_conversion_factor,
         (s.numerator_value / u.dayssup_num) * s.mme_conversion_factor AS MME
  FROM unique_fills u JOIN first_strength s ON u.ndc = s.ndc
  WHERE s.numerator_value > 0 AND u.dayssup_num >= 1 AND u.dayssup_num < 999
    AND u.dayssup_num = floor(u.dayssup_num)
),
doses AS (
  SELECT *, MME / dayssup AS daily_MME FROM converted
  WHERE MME > 0 AND dayssup > 0 AND MME / dayssup <= 400
),
dose_rows AS (
  SELECT pat_id, CAST(try_strptime(to_dt, '%Y-%m-%d') AS DATE) AS d, MME, daily_MME
  FROM doses WHERE daily_MME <= 200 AND pat_id IS NOT NULL
),
dose_anchor AS (SELECT pat_id, max(d) AS a FROM dose_rows GROUP BY pat_id),
dose_features AS (
  SELECT r.pat_id, x.a AS most_recent_date,
         coalesce(sum(r.MME) FILTER (WHERE r.d > x.a - 365 AND r.d <= x.a), 0)::DOUBLE AS MME_last_365_days,
         coalesce(sum(r.MME) FILTER (WHERE r.d > x.a - 730 AND r.d <= x.a), 0)::DOUBLE AS MME_last_2_years,
         coalesce(sum(r.MME) FILTER (WHERE r.d < x.a - 365), 0)::DOUBLE AS MME_prior_1_year,
         count(*) FILTER (WHERE r.d > x.a - 730 AND r.d <= x.a AND r.daily_MME > 120)::BIGINT AS MME_120_2_years
  FROM dose_rows r JOIN dose_anchor x ON r.pat_id = x.pat_id
  GROUP BY r.pat_id, x.a
),
prescriber_rows AS (
  SELECT pat_id, prscbr_id, CAST(try_strptime(to_dt, '%Y-%m-%d') AS DATE) AS d
  FROM doses WHERE pat_id IS NOT NULL
),
prescriber_anchor AS (SELECT pat_id, max(d) AS a FROM prescriber_rows GROUP BY pat_id),
prescriber_features AS (
  SELECT r.pat_id, x.a AS most_recent_date, x.a - 180 AS start_date_180_days,
         x.a - 730 AS start_date_2_years,
         count(DISTINCT r.prscbr_id) FILTER (WHERE r.d > x.a - 730 AND r.d <= x.a)::BIGINT AS prscbr_last_2_years,
         count(DISTINCT r.prscbr_id) FILTER (WHERE r.d > x.a - 180 AND r.d <= x.a)::BIGINT AS prscrbr_last_180_days
  FROM prescriber_rows r JOIN prescriber_anchor x ON r.pat_id = x.pat_id
  GROUP BY r.pat_id, x.a
),
patient_features AS (
  SELECT d.pat_id, d.most_recent_date, d.MME_last_365_days, d.MME_last_2_years,
         d.MME_prior_1_year, d.MME_120_2_years, p.start_date_180_days, p.start_date_2_years,
         p.prscbr_last_2_years, p.prscrbr_last_180_days
  FROM dose_features d JOIN prescriber_features p
    ON d.pat_id = p.pat_id AND d.most_recent_date IS NOT DISTINCT FROM p.most_recent_date
),
-- Diagnosis events: a stripped, upper-cased diagnosis value matches a listed
-- code when it fits the code's anchored pattern, each X standing for a digit.
dx_patterns AS (
  SELECT DISTINCT ICD_Code,
         '^' || regexp_replace(regexp_replace(ICD_Code, '([\\.\[\]{}()*+?^$|\-])', '\\\1', 'g'),
                               '[Xx]', '[0-9]', 'g') || '$' AS pattern,
         -- Every match has the code's length and starts with the text before its first X.
         length(ICD_Code) AS width, regexp_extract(ICD_Code, '^[^Xx]*') AS head
  FROM diagnosis_codes WHERE ICD_Code IS NOT NULL
),
dx_values AS (
  SELECT rid, unnest([diag1, diag2, diag3, diag4, diag5]) AS v, unnest([1, 2, 3, 4, 5]) AS pos
  FROM parsed WHERE pat_id IS NOT NULL
),
dx_matched AS (
  SELECT DISTINCT d.rid, d.pos, regexp_replace(d.v, '^\s+|\s+$', '', 'g') AS v
  FROM dx_values d JOIN dx_patterns p
    ON length(regexp_replace(d.v, '^\s+|\s+$', '', 'g')) = p.width
   AND starts_with(upper(regexp_replace(d.v, '^\s+|\s+$', '', 'g')), p.head)
   AND regexp_full_match(upper(regexp_replace(d.v, '^\s+|\s+$', '', 'g')), p.pattern)
  WHERE d.v IS NOT NULL AND regexp_replace(d.v, '^\s+|\s+$', '', 'g') <> ''
),
diagnosis_events AS (
  SELECT p.claim_year, p.pat_id, p.claimno,
         CAST(try_strptime(p.from_dt, '%Y-%m-%d') AS DATE) AS service_date,
         list(m.v ORDER BY m.pos) AS matched
  FROM parsed p JOIN dx_matched m ON p.rid = m.rid
  GROUP BY p.rid, p.claim_year, p.pat_id, p.claimno, p.from_dt
),
diagnosed_patients AS (
  SELECT pat_id, matched_icd_codes, service_date, 1 AS oud_label FROM (
    SELECT pat_id, array_to_string(matched, '|') AS matched_icd_codes, service_date,
           row_number() OVER (PARTITION BY pat_id ORDER BY service_date NULLS LAST,
                              array_to_string(matched, '|')) AS k
    FROM diagnosis_events WHERE claim_year BETWEEN 2006 AND 2022)
  WHERE k = 1
),
labeled AS (
  SELECT f.*, CAST(coalesce(d.oud_label, 0) AS INTEGER) AS oud_label,
         d.matched_icd_codes AS oud_icd_codes, d.service_date AS first_oud_date
  FROM patient_features f LEFT JOIN diagnosed_patients d ON f.pat_id = d.pat_id
)
