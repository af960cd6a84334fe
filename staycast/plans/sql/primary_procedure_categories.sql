-- The list holds the ICD-9 procedure chapters; a chapter's position from 0 is its category.
WITH chapters AS (
    SELECT (position - 1)::INTEGER AS category, span[1:2] AS low, span[4:5] AS high
    FROM unnest(['00-00', '01-05', '06-07', '08-16', '17-17', '18-20', '21-29', '30-34', '35-39',
                 '40-41', '42-54', '55-59', '60-64', '65-71', '72-75', '76-84', '85-86', '87-99'])
         WITH ORDINALITY AS listed(span, position)
)
SELECT admission_id, icd_code, coalesce(whole.category, 18) AS procedure_category,
       coalesce(digits.category, 18) AS prefix_category
FROM procedures_icd
LEFT JOIN chapters whole ON icd_code BETWEEN whole.low AND whole.high
LEFT JOIN chapters digits ON icd_code[1:2] BETWEEN digits.low AND digits.high
WHERE icd_version = '9' AND seq_num = '1'
