WITH numbered AS (
    SELECT *, sum(1 - readmission_status) OVER history AS chain_no, row_number() OVER history AS stay_no
    FROM $readmission_gaps JOIN admission USING (admission_id, patient_id)
    WINDOW history AS (PARTITION BY patient_id ORDER BY admission_time NULLS LAST, admission_id)
)
SELECT admission_id, patient_id, arg_min(admission_id, stay_no) OVER episode AS index_admission_id,
       stay_no - min(stay_no) OVER episode + 1 AS chain_position, count(*) OVER episode AS chain_stays,
       max(discharge_time) OVER episode AS chain_end
FROM numbered WINDOW episode AS (PARTITION BY patient_id, chain_no)
