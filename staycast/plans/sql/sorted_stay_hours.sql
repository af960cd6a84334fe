-- The values whose quantiles approx_stay_length_quantiles estimates.
SELECT coalesce(admission_type, '(missing)') AS name, list(hours ORDER BY hours) AS sorted
FROM $finished_stays GROUP BY ALL
