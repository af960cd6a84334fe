-- Every raw column with its position, kind and declared width. A width in brackets follows the name.
SELECT table_name, position, regexp_extract(spec, '^\w+') AS column_name,
       coalesce(nullif(split_part(spec, ':', 2), ''), 'text') AS kind,
       try_cast(regexp_extract(spec, '\((\d+)\)', 1) AS INTEGER) AS max_width, len(specs) AS column_count
FROM (VALUES
    ('admission', ['admission_id(8)', 'patient_id(8)', 'admission_time:time', 'discharge_time:time',
                   'death_time', 'admission_type(40)', 'admission_provider_id', 'admission_location(40)',
                   'discharge_location(40)', 'insurance(10)', 'primary_language(30)', 'marital_status(15)',
                   'race(50)', 'edregtime', 'edouttime', 'hospital_expire_flag']),
    ('patient', ['patient_id(8)', 'gender(1)', 'age:integer', 'anchor_year', 'anchor_year_group', 'dod']),
    ('service', ['patient_id(8)', 'admission_id(8)', 'transfertime', 'previous_service(8)',
                 'current_service(8)']),
    ('diagnoses_icd', ['patient_id(8)', 'admission_id(8)', 'seq_num', 'icd_code', 'icd_version']),
    ('procedures_icd', ['patient_id(8)', 'admission_id(8)', 'seq_num', 'chartdate', 'icd_code', 'icd_version']),
    ('emar', ['patient_id(8)', 'admission_id(8)', 'emar_id', 'emar_seq', 'poe_id', 'pharmacy_id',
              'enter_provider_id', 'chart_time:time', 'medication', 'event_txt(50)', 'scheduletime:time',
              'storetime:time']),
    ('drg_code', ['patient_id(8)', 'admission_id(8)', 'drg_type(8)', 'drg_code', 'description',
                  'drg_severity:integer', 'drg_mortality:integer']),
    ('vital', ['patient_id(8)', 'chartdate:time', 'seq_num:integer', 'result_name(50)', 'result_value(20)'])
) AS layouts(table_name, specs), unnest(specs) WITH ORDINALITY AS listed(spec, position)
