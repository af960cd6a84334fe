SELECT admission_id, matched.readings, chartdate, sbp, dbp, panel.map
FROM (
    SELECT admission_id, patient_id, count(*) AS readings, min(chartdate) AS chartdate
    FROM $stay_readings WHERE result_name = 'Blood Pressure' GROUP BY admission_id, patient_id
) matched
JOIN $blood_pressure_panels panel USING (patient_id, chartdate)
