WITH widths AS (
    SELECT cohort, count(indicator_name)::INTEGER AS indicator_count
    FROM $cohort_columns LEFT JOIN $fit_one_hot USING (column_name) GROUP BY cohort
)
SELECT cohort, admission_id,
       coalesce(list(indicator_name ORDER BY indicator_name) FILTER (ordinal > 0), []) AS indicators,
       indicator_count,
       indicator_count + CASE cohort WHEN 'vitals' THEN 22 WHEN 'bp' THEN 21 ELSE 18 END AS encoded_columns
FROM $recoded_cells JOIN widths USING (cohort) LEFT JOIN $fit_one_hot USING (column_name, category)
GROUP BY cohort, admission_id, indicator_count
