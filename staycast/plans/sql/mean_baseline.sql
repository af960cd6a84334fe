SELECT cohort, count(*) AS cohort_rows, avg(duration_hours) AS cohort_mean,
       stddev_pop(duration_hours) AS cohort_rmse, count(tested) AS test_rows, avg(tested) AS test_mean,
       stddev_pop(tested) AS baseline_rmse
FROM (SELECT *, if(split = 'test', duration_hours, NULL) AS tested FROM $split_train_test)
GROUP BY cohort HAVING test_rows > 0
