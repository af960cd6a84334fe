SELECT stay.admission_id, count(*) FILTER (result_name = 'BMI (kg/m2)') AS bmi_readings,
       count(*) FILTER (result_name = 'Weight (Lbs)') AS weight_readings,
       count(*) FILTER (result_name = 'Height (Inches)') AS height_readings,
       count(*) FILTER (result_name = 'Blood Pressure') AS pressure_readings,
       count(DISTINCT chartdate) AS reading_times, min(chartdate) AS first_reading, max(chartdate) AS last_reading
FROM admission stay
LEFT JOIN $stay_readings reading ON reading.admission_id = stay.admission_id
      AND result_name IN ('BMI (kg/m2)', 'Weight (Lbs)', 'Height (Inches)', 'Blood Pressure')
GROUP BY stay.admission_id
