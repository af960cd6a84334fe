SELECT stay.*, chartdate, max_bmi, min_bmi, weight, height
FROM $base_cohort stay
JOIN (SELECT DISTINCT admission_id, chartdate FROM $stay_readings) USING (admission_id)
JOIN $vitals_panels USING (patient_id, chartdate)
