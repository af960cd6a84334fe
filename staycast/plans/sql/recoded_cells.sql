-- Every grouped category of the clean cohorts, one per row.
SELECT cohort, admission_id, name AS column_name, value AS category
FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM $recode_cohorts) ON COLUMNS(* EXCLUDE (cohort, admission_id)))
