SELECT cohort, column_name, row_count, duplicate_rows, stay_count - count(*) FILTER (copy_no = 1) AS null_count
FROM $cohort_columns
JOIN $build_all_cohorts USING (cohort)
LEFT JOIN $cohort_cells USING (cohort, column_name)
GROUP BY cohort, column_name, row_count, duplicate_rows, stay_count
