SELECT admission_id, patient_id, lag(admission_id) OVER history AS previous_admission_id,
       (epoch_us(admission_time) - lag(epoch_us(discharge_time)) OVER history) / 3.6e9 AS gap_hours,
       coalesce(gap_hours < 720, false)::INTEGER AS readmission_status
FROM $clean_admissions WHERE patient_id IS NOT NULL
WINDOW history AS (PARTITION BY patient_id ORDER BY admission_time NULLS LAST, admission_id)
