-- The exact figures that approx_distinct_profile estimates.
SELECT table_name, column_name, count(value) AS non_null_rows, count(DISTINCT value) AS distinct_values
FROM $declared_columns LEFT JOIN $raw_cells USING (table_name, column_name)
GROUP BY ALL
