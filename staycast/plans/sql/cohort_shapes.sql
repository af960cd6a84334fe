SELECT cohort, row_count, stay_count AS stays, rows_before AS complete_stays, rows_after AS inlier_stays,
       (SELECT count(*) FROM $split_train_test WHERE cohort = built.cohort AND split = 'train') AS training_stays,
       column_count,
       CASE cohort WHEN 'vitals' THEN 14 WHEN 'bp' THEN 13 ELSE 10 END + (
           SELECT count(*)::INTEGER FROM $cohort_columns JOIN $fit_one_hot USING (column_name)
           WHERE cohort = built.cohort
             AND indicator_name NOT IN ('admission_location_INFORMATION NOT AVAILABLE', 'insurance_No charge')
       ) AS feature_count
FROM $build_all_cohorts built JOIN $outlier_removal_counts USING (cohort)
