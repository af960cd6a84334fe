SELECT stay.primary_language, count(*) AS stays, count(DISTINCT patient_id) AS patients
FROM admission stay JOIN $group_admission_categories grouped USING (admission_id)
WHERE grouped.primary_language = 'Other'
GROUP BY ALL
