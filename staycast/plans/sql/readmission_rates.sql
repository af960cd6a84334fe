SELECT date_trunc('month', admission_time)::DATE AS admission_month, coalesce(insurance, '(missing)') AS insurance,
       count(*) AS stays, sum(readmission_status)::BIGINT AS readmissions,
       avg(readmission_status) AS readmission_rate
FROM $readmission_gaps JOIN admission USING (admission_id)
WHERE admission_time IS NOT NULL
GROUP BY 1, 2
