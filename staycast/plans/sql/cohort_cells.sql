-- Every non-null value of the cohorts as text.
SELECT cohort, stay, copy_no::BIGINT AS copy_no, name AS column_name, value
FROM (
    UNPIVOT (SELECT admission_id AS stay, COLUMNS(*)::VARCHAR FROM $stacked_cohorts)
    ON COLUMNS(* EXCLUDE (cohort, stay, copy_no))
)
