-- The data lines that are one CSV record of their table's width, with their unquoted fields; empty is null.
SELECT line_id, target_table,
       [nullif(if(field[1] = '"', replace(field[2:-2], '""', '"'), field), '')
        FOR field IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^",]*)', 1)] AS fields
FROM import_line
JOIN (SELECT DISTINCT table_name AS target_table, column_count FROM $declared_columns) USING (target_table)
WHERE line_no != 1 AND regexp_full_match(',' || line_text, '(,("([^"]|"")*"|[^",\r\n]*))+')
  AND len(fields) = column_count
