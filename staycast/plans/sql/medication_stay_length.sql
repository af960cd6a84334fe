SELECT medication, sum(doses)::BIGINT AS doses, count(*) AS stays, avg(hours) AS mean_hours,
       stddev_samp(hours) AS std_hours
FROM $given_medications GROUP BY medication
