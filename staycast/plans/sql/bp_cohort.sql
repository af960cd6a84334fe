SELECT stay.*, chartdate, sbp, dbp, panel.map
FROM $base_cohort stay
JOIN (SELECT DISTINCT admission_id, chartdate FROM $stay_readings) USING (admission_id)
JOIN $blood_pressure_panels panel USING (patient_id, chartdate)
