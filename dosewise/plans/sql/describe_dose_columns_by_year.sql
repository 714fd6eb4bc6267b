-- Per load year statistics of the converted fills' dose columns.
WITH
{{claim_steps}}
SELECT claim_year, "column", count(value) AS count, avg(value) AS mean, stddev_samp(value) AS std,
       min(value) AS min, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
       quantile_cont(value, 0.75) AS p75, max(value) AS max
FROM (SELECT claim_year, k."column",
             CASE k."column" WHEN 'dayssup' THEN dayssup WHEN 'numerator_value' THEN numerator_value
                  WHEN 'mme_conversion_factor' THEN mme_conversion_factor ELSE MME END AS value
      FROM converted,
           (VALUES ('dayssup'), ('numerator_value'), ('mme_conversion_factor'), ('MME')) AS k("column"))
GROUP BY claim_year, "column"
