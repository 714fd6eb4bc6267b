-- Outcome-free share of new patients by band of their starting dose and day after the first fill.
WITH
{{claim_steps}},
fills AS (
  SELECT pat_id, CAST(try_strptime(to_dt, '%Y-%m-%d') AS DATE) AS d, MME
  FROM doses WHERE pat_id IS NOT NULL AND try_strptime(to_dt, '%Y-%m-%d') IS NOT NULL
),
starts AS (SELECT pat_id, min(d) AS start FROM fills GROUP BY pat_id HAVING min(d) >= DATE '2007-01-01'),
first_doses AS (
  SELECT s.pat_id, s.start, max(f.MME) AS dose FROM starts s JOIN fills f ON f.pat_id = s.pat_id AND f.d = s.start
  GROUP BY s.pat_id, s.start
),
first_outcomes AS (SELECT pat_id, min(service_date) AS outcome FROM diagnosis_events GROUP BY pat_id),
last_claims AS (
  SELECT pat_id, max(CAST(try_strptime(from_dt, '%Y-%m-%d') AS DATE)) AS seen FROM parsed GROUP BY pat_id
),
followed AS (
  SELECT CASE WHEN dose <= 50 THEN 'Low' WHEN dose <= 90 THEN 'Medium' WHEN dose <= 120 THEN 'High' ELSE 'Very High' END AS band,
         coalesce(outcome, seen) - start AS day, outcome IS NOT NULL AS reached
  FROM first_doses LEFT JOIN first_outcomes USING (pat_id) LEFT JOIN last_claims USING (pat_id)
  WHERE outcome IS NULL OR outcome > start
),
steps AS (
  SELECT o.band, o.day, (SELECT count(*) FROM followed f WHERE f.band = o.band AND f.day >= o.day) AS at_risk, o.outcomes
  FROM (SELECT band, day, count(*) AS outcomes FROM followed WHERE reached GROUP BY band, day) o
)
SELECT band, CAST(day AS INTEGER) AS day, at_risk::BIGINT AS at_risk, outcomes::BIGINT AS outcomes,
       (SELECT product(1 - p.outcomes / p.at_risk) FROM steps p WHERE p.band = s.band AND p.day <= s.day) AS outcome_free
FROM steps s
