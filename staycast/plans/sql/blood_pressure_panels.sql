SELECT * EXCLUDE (millionths), sign(millionths) * ((abs(millionths) + 15_000) // 30_000) / 100 AS map
FROM (
    SELECT patient_id, chartdate, count(*) AS readings, max(systolic) AS sbp, max(diastolic) AS dbp,
           ((sbp + 2 * dbp) * 1e6)::HUGEINT AS millionths
    FROM $parsed_readings
    WHERE measured AND result_name = 'Blood Pressure' AND patient_id IS NOT NULL AND chartdate IS NOT NULL
    GROUP BY patient_id, chartdate
)
