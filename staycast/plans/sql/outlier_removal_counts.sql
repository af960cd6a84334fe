SELECT cohort, count(DISTINCT admission_id) AS rows_before,
       count(DISTINCT admission_id) FILTER (is_outlier AND NOT by_range) AS z_flagged,
       count(DISTINCT admission_id) FILTER (is_outlier AND by_range) AS range_flagged,
       count(DISTINCT admission_id) FILTER (is_outlier) AS rows_removed, rows_before - rows_removed AS rows_after
FROM (SELECT DISTINCT cohort FROM $cohort_columns)
LEFT JOIN (
    SELECT *, feature IN ('max_bmi', 'min_bmi', 'height', 'weight', 'sbp', 'dbp') AS by_range FROM $flag_outliers
) USING (cohort)
GROUP BY cohort
