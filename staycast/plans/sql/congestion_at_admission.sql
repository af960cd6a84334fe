SELECT admission_id,
       (SELECT count(*) FROM $finished_stays WHERE admission_id != stay.admission_id
           AND admission_time <= stay.admission_time AND discharge_time > stay.admission_time) AS occupied_beds,
       (SELECT count(*) FROM $finished_stays WHERE admission_id != stay.admission_id
           AND admission_time <= stay.admission_time
           AND admission_time > stay.admission_time - INTERVAL 24 HOUR) AS recent_admissions
FROM $finished_stays stay
