SELECT admission_id, micros / 1e6 AS duration_seconds, micros / 3.6e9 AS exact_hours,
       (micros // 60_000_000 / 60)::DECIMAL(18, 4) AS duration_hours
FROM (SELECT admission_id, epoch_us(discharge_time) - epoch_us(admission_time) AS micros FROM admission)
WHERE micros >= 0 OR micros IS NULL
