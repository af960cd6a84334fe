SELECT patient_id, chartdate, bmis[-1] AS max_bmi, bmis[1] AS min_bmi, weights[-1] AS weight, heights[-1] AS height,
       list_max(bmis) AS numeric_max_bmi, list_min(bmis) AS numeric_min_bmi,
       list_max(weights) AS numeric_weight, list_max(heights) AS numeric_height
FROM $body_panels
