-- Days between a patient's first and last fill without a claim, without supply, and without both.
WITH
{{claim_steps}},
fills AS (
  SELECT pat_id, CAST(try_strptime(to_dt, '%Y-%m-%d') AS DATE) AS d, CAST(dayssup AS INTEGER) AS supply
  FROM doses WHERE pat_id IS NOT NULL AND try_strptime(to_dt, '%Y-%m-%d') IS NOT NULL
),
ends AS (SELECT pat_id, min(d) AS a, max(d) AS z FROM fills GROUP BY pat_id),
claim_dates AS (
  SELECT pat_id, CAST(try_strptime(from_dt, '%Y-%m-%d') AS DATE) AS one, CAST(try_strptime(to_dt, '%Y-%m-%d') AS DATE) AS other
  FROM parsed WHERE pat_id IN (SELECT pat_id FROM ends)
),
days AS (
  SELECT pat_id, CAST(unnest(generate_series(a + 1, z - 1, INTERVAL 1 DAY)) AS DATE) AS day FROM ends
),
claim_days AS (
  SELECT DISTINCT pat_id, CAST(unnest(generate_series(least(one, other), greatest(one, other), INTERVAL 1 DAY)) AS DATE) AS day
  FROM claim_dates WHERE coalesce(one, other) IS NOT NULL
),
supply_days AS (
  SELECT DISTINCT pat_id, CAST(unnest(generate_series(d, d + supply - 1, INTERVAL 1 DAY)) AS DATE) AS day FROM fills
),
marked AS (
  SELECT e.pat_id, e.day, c.day IS NULL AS no_claim, s.day IS NULL AS no_supply
  FROM days e LEFT JOIN claim_days c ON e.pat_id = c.pat_id AND e.day = c.day
  LEFT JOIN supply_days s ON e.pat_id = s.pat_id AND e.day = s.day
),
gaps AS (
  SELECT pat_id, count(*) AS n FROM (
    SELECT pat_id, day - CAST(row_number() OVER (PARTITION BY pat_id ORDER BY day) AS INTEGER) AS run FROM marked WHERE no_claim)
  GROUP BY pat_id, run
)
SELECT e.pat_id, e.a AS first_fill, e.z AS last_fill, CAST(count(m.day) AS INTEGER) AS days_between,
       CAST(count(*) FILTER (WHERE no_claim) AS INTEGER) AS days_without_claim,
       CAST(count(*) FILTER (WHERE no_supply) AS INTEGER) AS days_without_supply,
       CAST(count(*) FILTER (WHERE no_claim AND no_supply) AS INTEGER) AS days_without_both,
       CAST(coalesce((SELECT max(n) FROM gaps g WHERE g.pat_id = e.pat_id), 0) AS INTEGER) AS longest_gap
FROM ends e LEFT JOIN marked m ON e.pat_id = m.pat_id
GROUP BY e.pat_id, e.a, e.z
