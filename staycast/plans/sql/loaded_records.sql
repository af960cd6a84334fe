-- The fields of every delivered line that is loaded.
SELECT line_id, target_table, fields
FROM $delivered_records JOIN $load_delivery USING (line_id, target_table)
WHERE verdict = 'loaded'
