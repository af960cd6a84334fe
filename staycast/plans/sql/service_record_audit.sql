SELECT admission_id, service_rows, first_rows,
       CASE WHEN service_rows = 0 THEN 'no_service' WHEN service_rows = 1 THEN 'lone_transfer'
            WHEN first_rows = 0 THEN 'no_first_service' ELSE 'several_first_services' END AS problem
FROM $service_tallies WHERE first_rows != 1
