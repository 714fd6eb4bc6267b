-- Eligible patients per dose band, per pattern tag and for the high-risk rule (no sampling).
WITH
{{claim_steps}},
banded AS (
  SELECT *,
         CASE WHEN MME_last_365_days IS NULL THEN NULL
              WHEN MME_last_365_days <= 50 THEN 'Low'
              WHEN MME_last_365_days <= 90 THEN 'Medium'
              WHEN MME_last_365_days <= 120 THEN 'High'
              ELSE 'Very High' END AS MME_category
  FROM patient_features
),
memberships AS (
  SELECT unnest(list_filter([
    CASE WHEN MME_category IS NOT NULL THEN {'kind': 'band', 'name': MME_category} END,
    CASE WHEN MME_last_365_days > 120 AND prscbr_last_2_years = 1
         THEN {'kind': 'pattern', 'name': 'high_dose_single_prescriber'} END,
    CASE WHEN MME_last_365_days < 50 AND prscbr_last_2_years >= 4
         THEN {'kind': 'pattern', 'name': 'low_dose_many_prescribers'} END,
    CASE WHEN MME_last_365_days < 10 AND MME_prior_1_year > 100
         THEN {'kind': 'pattern', 'name': 'dose_stopped'} END,
    CASE WHEN MME_120_2_years >= 1 AND prscbr_last_2_years >= 3 AND MME_category = 'Very High'
         THEN {'kind': 'high_risk', 'name': 'high_risk'} END
  ], lambda x: x IS NOT NULL), recursive := true)
  FROM banded
),
every_group AS (
  SELECT * FROM (VALUES ('band', 'Low'), ('band', 'Medium'), ('band', 'High'), ('band', 'Very High'),
                        ('pattern', 'high_dose_single_prescriber'), ('pattern', 'low_dose_many_prescribers'),
                        ('pattern', 'dose_stopped'), ('high_risk', 'high_risk')) AS g(kind, name)
)
SELECT e.kind, e.name, CAST(count(m.kind) AS BIGINT) AS patients
FROM every_group e LEFT JOIN memberships m ON m.kind = e.kind AND m.name = e.name
GROUP BY e.kind, e.name
