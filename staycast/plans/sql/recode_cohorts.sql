SELECT cohort, admission_id, grouped.admission_type, grouped.admission_location, insurance,
       grouped.primary_language, marital_status, grouped.race,
       coalesce(group_name, first_service) AS first_service, gender, procedure_category
FROM $clean_cohorts
JOIN $group_admission_categories grouped USING (admission_id)
LEFT JOIN $category_groups ON column_name = 'first_service' AND category = first_service
