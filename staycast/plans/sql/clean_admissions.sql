SELECT patient_id, admission_id, admission_time, discharge_time, admission_type, admission_location,
       insurance, primary_language, marital_status, race
FROM $service_tallies
WHERE (discharge_time < admission_time) IS NOT TRUE AND (service_rows > 1 OR first_rows = 1)
