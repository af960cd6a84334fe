SELECT coalesce(admission_type, '(missing)') AS admission_type, severity AS drg_severity, count(*) AS stays,
       sum(hours) AS total_hours, avg(hours) AS mean_hours, stddev_samp(hours) AS std_hours,
       max(hours) AS max_hours
FROM $finished_stays GROUP BY 1, 2
