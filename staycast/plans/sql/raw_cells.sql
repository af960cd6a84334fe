-- Every non-null value of the raw tables as text, with its table and column.
          SELECT 'admission' AS table_name, name AS column_name, value
          FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM admission) ON COLUMNS(*))
UNION ALL SELECT 'patient', * FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM patient) ON COLUMNS(*))
UNION ALL SELECT 'service', * FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM service) ON COLUMNS(*))
UNION ALL SELECT 'diagnoses_icd', * FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM diagnoses_icd) ON COLUMNS(*))
UNION ALL SELECT 'procedures_icd', * FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM procedures_icd) ON COLUMNS(*))
UNION ALL SELECT 'emar', * FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM emar) ON COLUMNS(*))
UNION ALL SELECT 'drg_code', * FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM drg_code) ON COLUMNS(*))
UNION ALL SELECT 'vital', * FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM vital) ON COLUMNS(*))
