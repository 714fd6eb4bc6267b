-- Label counts, prevalence and imbalance of the labeled dataset.
WITH
{{claim_steps}}
SELECT count(*) AS rows, count(*) FILTER (WHERE oud_label = 1) AS positives,
       count(*) FILTER (WHERE oud_label = 0) AS negatives,
       (count(*) FILTER (WHERE oud_label = 1))::DOUBLE / count(*) AS prevalence,
       (count(*) FILTER (WHERE oud_label = 0))::DOUBLE / greatest(count(*) FILTER (WHERE oud_label = 1), 1) AS imbalance
FROM labeled
