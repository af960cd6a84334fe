SELECT admission_id, current_service AS first_service, coalesce(group_name, current_service) AS service_group
FROM service LEFT JOIN $category_groups ON column_name = 'first_service' AND category = current_service
WHERE previous_service IS NULL
