SELECT year(admission_time)::INTEGER AS admission_year, count(*) AS stays, avg(hours) AS label_mean,
       if(min(hours) = max(hours), 0, stddev_pop(hours)) AS baseline_rmse,
       sqrt(avg((forecast - hours) ** 2)) AS rmse,
       1 - (rmse / nullif(baseline_rmse, 0)) ** 2 AS r2, 1 - rmse / nullif(baseline_rmse, 0) AS gain
FROM (SELECT *, avg(hours) OVER (PARTITION BY admission_type, severity) AS forecast FROM $finished_stays)
GROUP BY 1
