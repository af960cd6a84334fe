WITH numbers AS (
    UNPIVOT (
        SELECT cohort, admission_id,
               COLUMNS('_count|_hours|_bmi|^(medications_.*|age|height|weight|sbp|dbp|map)')::DOUBLE
        FROM $clean_cohorts
    ) ON COLUMNS(* EXCLUDE (cohort, admission_id)) INTO NAME feature VALUE feature_value
)
SELECT cohort, admission_id, feature, feature_value,
       if(min(feature_value) OVER peers < max(feature_value) OVER peers,
          (feature_value - avg(feature_value) OVER peers) / stddev_pop(feature_value) OVER peers, NULL) AS z_score,
       coalesce(feature_value NOT BETWEEN low AND high, round(abs(z_score), 12) > 3, false) AS is_outlier
FROM numbers
LEFT JOIN (VALUES ('max_bmi', 10, 100), ('min_bmi', 10, 100), ('height', 36, 84), ('weight', 50, 800),
                  ('sbp', 70, 200), ('dbp', 30, 130)) AS limits(feature, low, high) USING (feature)
WINDOW peers AS (PARTITION BY cohort, feature)
