SELECT patient_id, chartdate, result_value, measure,
       CASE measure WHEN 'sbp' THEN systolic WHEN 'dbp' THEN diastolic ELSE number END AS measured_value,
       CASE WHEN measured_value < low THEN 'low' WHEN measured_value > high THEN 'high' END AS direction
FROM $parsed_readings
JOIN (VALUES ('BMI (kg/m2)', 'bmi', 10, 100), ('Height (Inches)', 'height', 36, 84),
             ('Weight (Lbs)', 'weight', 50, 800), ('Blood Pressure', 'sbp', 70, 200),
             ('Blood Pressure', 'dbp', 30, 130)) AS limits(result_name, measure, low, high) USING (result_name)
WHERE direction IS NOT NULL
