SELECT result_name, count(*) AS readings, count(*) FILTER (measured IS NOT TRUE) AS missing_values,
       count(number) AS number_values, count(systolic + diastolic) FILTER (len(pieces) = 2) AS pressure_values,
       readings - missing_values - number_values - pressure_values AS unreadable_values,
       min(number) AS min_number, max(number) AS max_number
FROM $parsed_readings WHERE result_name IS NOT NULL
GROUP BY result_name
