-- Each stay's billing record with the highest scores.
SELECT DISTINCT ON (admission_id) admission_id, drg_severity, drg_mortality
FROM drg_code ORDER BY drg_severity DESC NULLS LAST, drg_mortality DESC NULLS LAST
