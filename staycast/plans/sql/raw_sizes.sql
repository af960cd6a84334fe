-- The rows of each raw table, and how many of them repeat another.
SELECT table_name, count(content) AS row_count, count(content) - count(DISTINCT content) AS repeated_rows
FROM (SELECT DISTINCT table_name FROM $declared_columns)
LEFT JOIN (
              SELECT 'admission' AS table_name, to_json(whole_row)::VARCHAR AS content FROM admission whole_row
    UNION ALL SELECT 'patient', to_json(whole_row) FROM patient whole_row
    UNION ALL SELECT 'service', to_json(whole_row) FROM service whole_row
    UNION ALL SELECT 'diagnoses_icd', to_json(whole_row) FROM diagnoses_icd whole_row
    UNION ALL SELECT 'procedures_icd', to_json(whole_row) FROM procedures_icd whole_row
    UNION ALL SELECT 'emar', to_json(whole_row) FROM emar whole_row
    UNION ALL SELECT 'drg_code', to_json(whole_row) FROM drg_code whole_row
    UNION ALL SELECT 'vital', to_json(whole_row) FROM vital whole_row
) USING (table_name)
GROUP BY table_name
