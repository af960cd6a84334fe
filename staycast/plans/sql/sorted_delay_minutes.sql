-- The values whose quantiles approx_medication_delay_quantiles estimates.
SELECT medication AS name, list(delay / 6e7 ORDER BY delay) AS sorted
FROM $medication_events WHERE medication IS NOT NULL AND delay IS NOT NULL
GROUP BY ALL
