SELECT cohort, admission_id, duration_hours,
       CASE WHEN draw < 0.2 THEN 'test' WHEN draw < 0.5 OR cohort != 'base' THEN 'train' ELSE 'unused' END AS split
FROM (SELECT *, ('0x' || md5('42:' || admission_id)[1:8])::BIGINT / 2 ** 32 AS draw FROM $model_ready_cohorts)
