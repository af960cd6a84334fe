WITH fates AS (
    SELECT CASE WHEN discharge_time < admission_time THEN 1
                WHEN service_rows = 0 THEN 2
                WHEN service_rows = 1 AND first_rows = 0 THEN 3
                WHEN first_rows = 0 THEN 4
                WHEN patient_id IN (SELECT patient_id FROM patient) THEN 6
                ELSE 5 END AS fate
    FROM $service_tallies
)
SELECT step_no, reason, (SELECT count(*) FROM fates WHERE fate = step_no) AS removed,
       (SELECT count(*) FROM fates WHERE fate > step_no) AS remaining
FROM (VALUES (1, 'negative_stay'), (2, 'no_service'), (3, 'lone_transfer'), (4, 'no_first_service'),
             (5, 'no_patient')) AS steps(step_no, reason)
