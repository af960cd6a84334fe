-- Per patient and time with all three measures: the numbers of each, in the order of their text.
SELECT patient_id, chartdate, count(*) AS readings,
       list(number ORDER BY result_value) FILTER (result_name = 'BMI (kg/m2)') AS bmis,
       list(number ORDER BY result_value) FILTER (result_name = 'Weight (Lbs)') AS weights,
       list(number ORDER BY result_value) FILTER (result_name = 'Height (Inches)') AS heights
FROM $parsed_readings
WHERE measured AND patient_id IS NOT NULL AND chartdate IS NOT NULL
  AND result_name IN ('BMI (kg/m2)', 'Weight (Lbs)', 'Height (Inches)')
GROUP BY ALL HAVING len(bmis) * len(weights) * len(heights) > 0
