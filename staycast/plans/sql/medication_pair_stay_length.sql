WITH supported AS (SELECT *, count(*) OVER (PARTITION BY medication) AS support FROM $given_medications)
SELECT a.medication AS medication_a, b.medication AS medication_b, count(*) AS stays, avg(a.hours) AS mean_hours,
       count(*) * (SELECT count(DISTINCT admission_id) FROM supported) / (a.support * b.support) AS lift
FROM supported a JOIN supported b ON a.admission_id = b.admission_id AND a.medication < b.medication
GROUP BY a.medication, b.medication, a.support, b.support HAVING count(*) >= 3
