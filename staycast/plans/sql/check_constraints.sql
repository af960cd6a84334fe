WITH rules AS (
    SELECT table_name, column_name, 'width' AS rule_name, max_width FROM $declared_columns WHERE max_width > 0
    UNION ALL
    SELECT table_name, column_name, unnest(['not_null', 'unique']), NULL
    FROM $declared_columns WHERE column_name = table_name || '_id' AND position = 1
)
SELECT table_name, column_name, rule_name, max_width, row_count AS rows_checked,
       CASE rule_name WHEN 'width' THEN count(*) FILTER (length(value) > max_width)
                      WHEN 'not_null' THEN row_count - count(value)
                      ELSE count(value) - count(DISTINCT value) END AS violations
FROM rules
JOIN $raw_sizes USING (table_name)
LEFT JOIN $raw_cells USING (table_name, column_name)
GROUP BY table_name, column_name, rule_name, max_width, row_count
