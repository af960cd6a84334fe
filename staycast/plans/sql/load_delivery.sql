WITH faults AS (
    SELECT line_id, target_table, target_table IN ('admission', 'patient') AS keyed,
           any_value(value) FILTER (position = 1) AS first_field,
           any_value(value) FILTER (column_name = 'patient_id') AS named_patient,
           CASE WHEN bool_or(value IS NOT NULL AND CASE kind
                        WHEN 'time' THEN NOT is_time
                        WHEN 'integer' THEN NOT regexp_full_match(value, '[+-]?[0-9]+')
                                            OR try_cast(value AS INTEGER) IS NULL END) THEN 'bad_value'
                WHEN bool_or(length(value) > max_width) THEN 'too_wide'
                WHEN keyed AND first_field IS NULL THEN 'null_key' END AS fault
    FROM $delivered_fields GROUP BY line_id, target_table
), judged AS (
    SELECT line_id, named_patient, coalesce(fault, if(
        keyed AND line_id < max(line_id) OVER (PARTITION BY target_table, first_field, fault), 'superseded', 'loaded'
    )) AS judgement
    FROM faults
)
SELECT line_id, target_table,
       CASE WHEN line_no = 1 THEN 'header'
            WHEN target_table NOT IN (SELECT table_name FROM $declared_columns) THEN 'unknown_table'
            ELSE coalesce(judgement, 'bad_shape') END AS verdict,
       if(judgement = 'loaded', named_patient, NULL) AS patient_id
FROM import_line LEFT JOIN judged USING (line_id)
