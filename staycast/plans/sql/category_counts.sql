SELECT column_name, category, count(*) AS stays, stays / sum(stays) OVER (PARTITION BY column_name) AS share,
       (row_number() OVER (PARTITION BY column_name ORDER BY stays DESC, category))::INTEGER AS frequency_rank
FROM $recoded_cells WHERE cohort = 'base' OR column_name = 'procedure_category'
GROUP BY column_name, category
