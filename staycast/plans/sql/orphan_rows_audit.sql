WITH ids AS (
              SELECT 'admission' AS table_name, patient_id, NULL::VARCHAR AS admission_id FROM admission
    UNION ALL SELECT 'service', patient_id, admission_id FROM service
    UNION ALL SELECT 'diagnoses_icd', patient_id, admission_id FROM diagnoses_icd
    UNION ALL SELECT 'procedures_icd', patient_id, admission_id FROM procedures_icd
    UNION ALL SELECT 'emar', patient_id, admission_id FROM emar
    UNION ALL SELECT 'drg_code', patient_id, admission_id FROM drg_code
    UNION ALL SELECT 'vital', patient_id, NULL FROM vital
), audited AS (
    SELECT DISTINCT table_name, if(table_name IN ('admission', 'vital'), NULL, 1) AS has_stay
    FROM $declared_columns WHERE table_name != 'patient'
)
SELECT audited.table_name, count(ids.table_name) AS row_count,
       count(ids.table_name) - count(ids.patient_id) AS null_patient,
       count(ids.patient_id) - count(person.patient_id) AS unknown_patient,
       has_stay * (count(ids.table_name) - count(ids.admission_id)) AS null_stay,
       has_stay * (count(ids.admission_id) - count(stay.admission_id)) AS unknown_stay,
       has_stay * count(*) FILTER (ids.patient_id != stay.patient_id) AS wrong_patient
FROM audited
LEFT JOIN ids ON ids.table_name = audited.table_name
LEFT JOIN patient person ON person.patient_id = ids.patient_id
LEFT JOIN admission stay ON stay.admission_id = ids.admission_id
GROUP BY audited.table_name, has_stay
