SELECT line_id, fields[1] AS patient_id, fields[2] AS admission_id, fields[3] AS emar_id, fields[4] AS emar_seq,
       fields[5] AS poe_id, fields[6] AS pharmacy_id, fields[7] AS enter_provider_id,
       fields[8]::TIMESTAMP AS chart_time, fields[9] AS medication, fields[10] AS event_txt,
       fields[11]::TIMESTAMP AS scheduletime, fields[12]::TIMESTAMP AS storetime
FROM $loaded_records WHERE target_table = 'emar'
