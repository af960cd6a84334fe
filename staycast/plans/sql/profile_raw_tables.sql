SELECT table_name, column_name, row_count, column_count::INTEGER AS column_count, repeated_rows,
       row_count - count(value) AS null_count, count(*) FILTER (trim(value, ' ') = '') AS blank_count
FROM $declared_columns
JOIN $raw_sizes USING (table_name)
LEFT JOIN $raw_cells USING (table_name, column_name)
GROUP BY table_name, column_name, row_count, column_count, repeated_rows
