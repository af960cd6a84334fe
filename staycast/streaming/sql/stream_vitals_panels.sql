SELECT patient_id, chartdate, readings, max_bmi, min_bmi, weight, height
FROM $vitals_panels JOIN $body_panels USING (patient_id, chartdate)
