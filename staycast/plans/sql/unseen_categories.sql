SELECT cohort, column_name, category, count(*) AS stays,
       (SELECT category FROM $fit_one_hot WHERE column_name = cell.column_name AND ordinal = 0) AS confused_with
FROM $recoded_cells cell ANTI JOIN $fit_one_hot USING (column_name, category)
GROUP BY cohort, column_name, category
