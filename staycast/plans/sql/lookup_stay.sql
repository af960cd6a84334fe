SELECT * FROM $base_cohort
WHERE admission_id = (
    SELECT min(admission_id) FROM (SELECT admission_id FROM $base_cohort GROUP BY ALL HAVING count(*) > 1)
)
