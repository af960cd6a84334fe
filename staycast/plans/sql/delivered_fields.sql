-- Every field of those records with its declared column, and whether it is a real time.
SELECT line_id, target_table, column_name, position, kind, max_width, fields[position] AS value,
       regexp_full_match(value, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?') AND value >= '0001'
           AND try_cast(value AS TIMESTAMP) IS NOT NULL AS is_time
FROM $delivered_records JOIN $declared_columns ON table_name = target_table
