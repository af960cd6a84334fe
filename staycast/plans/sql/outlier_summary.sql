SELECT cohort, feature, is_outlier, count(*) AS row_count, min(feature_value) AS min_value,
       max(feature_value) AS max_value, round(avg(feature_value), 2) AS mean_value,
       round(stddev_samp(feature_value), 2) AS std_value
FROM $flag_outliers GROUP BY ALL
