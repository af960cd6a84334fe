-- The rows of all four cohorts, numbered within each cohort and stay.
SELECT *, row_number() OVER (
    PARTITION BY cohort, admission_id ORDER BY chartdate, first_service NULLS LAST, procedure_category
) AS copy_no
FROM (
                      SELECT 'base' AS cohort, * FROM $base_cohort
    UNION ALL BY NAME SELECT 'vitals' AS cohort, * FROM $vitals_cohort
    UNION ALL BY NAME SELECT 'bp' AS cohort, * FROM $bp_cohort
    UNION ALL BY NAME SELECT 'procedures' AS cohort, * FROM $procedures_cohort
)
