SELECT column_name, category,
       (row_number() OVER (
           PARTITION BY column_name ORDER BY if(column_name = 'procedure_category', lpad(category, 2, '0'), category)
       ) - 1)::INTEGER AS ordinal,
       if(ordinal > 0, column_name || '_' || category, NULL) AS indicator_name
FROM (SELECT DISTINCT column_name, category FROM $recoded_cells WHERE cohort = 'procedures')
