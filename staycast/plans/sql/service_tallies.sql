-- Every admission with the number of its service rows, and of the first assignments among them.
SELECT stay.*,
       (SELECT count(*) FROM service WHERE admission_id = stay.admission_id) AS service_rows,
       (SELECT count(*) - count(previous_service) FROM service WHERE admission_id = stay.admission_id) AS first_rows
FROM admission stay
