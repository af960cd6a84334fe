SELECT target_table, column_name, count(*) FILTER (form = 'empty') AS empties,
       count(*) FILTER (form = 'integer') AS integers, count(*) FILTER (form = 'decimal') AS decimals,
       count(*) FILTER (form = 'timestamp') AS timestamps, count(*) FILTER (form = 'text') AS texts,
       CASE count(value) WHEN 0 THEN 'text' WHEN integers THEN 'integer' WHEN integers + decimals THEN 'decimal'
                         WHEN timestamps THEN 'timestamp' ELSE 'text' END AS inferred_type
FROM (
    SELECT *, CASE WHEN value IS NULL THEN 'empty'
                   WHEN regexp_full_match(value, '[+-]?[0-9]{1,18}') THEN 'integer'
                   WHEN regexp_full_match(value, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN 'decimal'
                   WHEN is_time THEN 'timestamp' ELSE 'text' END AS form
    FROM $delivered_fields
)
GROUP BY target_table, column_name
