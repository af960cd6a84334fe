SELECT admission_id,
       (SELECT count(*) FROM procedures_icd WHERE admission_id = stay.admission_id) AS procedure_count,
       (SELECT count(*) FROM diagnoses_icd WHERE admission_id = stay.admission_id) AS diagnoses_count,
       (SELECT count(*) FROM emar WHERE admission_id = stay.admission_id) AS medications_ordered,
       (SELECT count(*) FROM $medication_events WHERE admission_id = stay.admission_id AND given)
           AS medications_given
FROM admission stay
