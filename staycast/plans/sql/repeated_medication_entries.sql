SELECT admission_id, count(*) AS medications_ordered, count(*) FILTER (given) AS medications_given,
       count(*) FILTER (is_first) AS ordered_once, count(*) FILTER (is_first AND given) AS given_once
FROM (
    SELECT *, emar_id IS NULL OR 1 = row_number() OVER (
        PARTITION BY admission_id, emar_id ORDER BY storetime NULLS LAST, event_txt NULLS LAST
    ) AS is_first
    FROM $medication_events WHERE admission_id IS NOT NULL
)
GROUP BY admission_id HAVING medications_ordered > ordered_once
