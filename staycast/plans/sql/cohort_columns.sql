-- The columns of each cohort, apart from chartdate.
SELECT cohort, unnest([
    'patient_id', 'admission_id', 'admission_time', 'discharge_time', 'admission_type', 'admission_location',
    'insurance', 'primary_language', 'marital_status', 'race', 'procedure_count', 'diagnoses_count',
    'first_service', 'medications_ordered', 'medications_given', 'readmission_status', 'duration_seconds',
    'age', 'gender', 'duration_hours', 'drg_severity', 'drg_mortality', 'medication_delays_seconds',
    'medication_duration_seconds', 'medication_delays_hours', 'medication_duration_hours'
] || extras) AS column_name
FROM (VALUES ('base', []), ('vitals', ['max_bmi', 'min_bmi', 'weight', 'height']), ('bp', ['sbp', 'dbp', 'map']),
             ('procedures', ['procedure_category'])) AS listed(cohort, extras)
