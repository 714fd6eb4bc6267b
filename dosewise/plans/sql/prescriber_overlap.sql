-- Pairs of prescribers whose supplies to the same patient share days.
WITH
{{claim_steps}},
supplied AS (
  SELECT DISTINCT pat_id, regexp_replace(prscbr_id, '^\s+|\s+$', '', 'g') AS prescriber,
         unnest(generate_series(try_strptime(to_dt, '%Y-%m-%d'),
                                try_strptime(to_dt, '%Y-%m-%d') + to_days(CAST(dayssup AS INTEGER) - 1), INTERVAL 1 DAY)) AS day
  FROM doses
  WHERE pat_id IS NOT NULL AND regexp_replace(prscbr_id, '^\s+|\s+$', '', 'g') <> '' AND try_strptime(to_dt, '%Y-%m-%d') IS NOT NULL
)
SELECT a.prescriber AS prescriber_a, b.prescriber AS prescriber_b,
       count(DISTINCT a.pat_id)::BIGINT AS patients, count(*)::BIGINT AS days
FROM supplied a JOIN supplied b ON a.pat_id = b.pat_id AND a.day = b.day AND a.prescriber < b.prescriber
GROUP BY a.prescriber, b.prescriber
