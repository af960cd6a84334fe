SELECT cohort, count(admission_id) AS row_count, count(DISTINCT admission_id) AS stay_count,
       count(DISTINCT patient_id) AS patient_count, row_count - stay_count AS duplicate_rows, column_count,
       coalesce(sum(duration_hours), 0)::DOUBLE AS total_hours
FROM (SELECT cohort, count(*)::INTEGER AS column_count FROM $cohort_columns GROUP BY cohort)
LEFT JOIN $stacked_cohorts USING (cohort)
GROUP BY cohort, column_count
