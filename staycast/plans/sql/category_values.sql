SELECT DISTINCT column_name, value AS category, grouped.category AS grouped_category
FROM $recoded_cells grouped JOIN (SELECT *, stay AS admission_id FROM $cohort_cells WHERE copy_no = 1)
     USING (cohort, admission_id, column_name)
WHERE cohort = 'base' OR column_name = 'procedure_category'
