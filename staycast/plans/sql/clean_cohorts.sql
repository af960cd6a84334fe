WITH filled AS (
    SELECT cohort, stay AS admission_id, count(*) AS column_count
    FROM $cohort_cells WHERE copy_no = 1 AND column_name != 'chartdate' GROUP BY ALL
), complete AS (
    SELECT * FROM filled SEMI JOIN $build_all_cohorts USING (cohort, column_count)
)
SELECT * EXCLUDE (chartdate, copy_no) FROM $stacked_cohorts SEMI JOIN complete USING (cohort, admission_id)
WHERE copy_no = 1
