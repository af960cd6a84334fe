-- Every measured reading with each stay whose time band holds it.
SELECT admission_id, reading.*
FROM admission JOIN $parsed_readings reading USING (patient_id)
WHERE measured AND chartdate + INTERVAL 2 DAY >= admission_time AND chartdate <= discharge_time
