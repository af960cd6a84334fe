WITH inliers AS (
    SELECT *, min(feature_value) OVER peers AS low, max(feature_value) OVER peers AS high
    FROM $flag_outliers WHERE NOT is_outlier WINDOW peers AS (PARTITION BY cohort, feature)
)
SELECT cohort, feature, bin_no::INTEGER AS bin_no,
       count(*) FILTER (least(floor(10 * (feature_value - low) / (high - low)), 9) = bin_no) AS row_count,
       min(z_score) AS z_min, max(z_score) AS z_max
FROM (SELECT *, unnest(range(10)) AS bin_no FROM inliers WHERE low < high)
GROUP BY cohort, feature, bin_no
