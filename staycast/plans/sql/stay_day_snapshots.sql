WITH midnights AS (
    SELECT admission_id, admission_time, discharge_time,
           unnest(range(admission_time::DATE + INTERVAL 1 DAY, discharge_time, INTERVAL 1 DAY)) AS snapshot_time
    FROM $clean_admissions
    WHERE admission_time::DATE + INTERVAL 1 DAY < discharge_time
), times AS (
    SELECT text, try_cast(text AS TIMESTAMP) AS time
    FROM (SELECT chartdate AS text FROM procedures_icd UNION SELECT transfertime FROM service)
    WHERE regexp_full_match(text, '[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?')
      AND text NOT LIKE '0000%'
), medications AS (
    SELECT admission_id, snapshot_time, count(*) AS ordered, count(*) FILTER (given) AS given,
           count(*) FILTER (storetime >= snapshot_time - INTERVAL 24 HOUR) AS recent
    FROM midnights JOIN $medication_events USING (admission_id)
    WHERE storetime < snapshot_time
    GROUP BY ALL
), performed AS (
    SELECT admission_id, snapshot_time, count(*) AS performed
    FROM midnights JOIN procedures_icd USING (admission_id) JOIN times ON text = chartdate
    WHERE time < snapshot_time
    GROUP BY ALL
), services AS (
    SELECT admission_id, snapshot_time, current_service
    FROM midnights JOIN service USING (admission_id) JOIN times ON text = transfertime
    WHERE time < snapshot_time
    QUALIFY row_number() OVER (
        PARTITION BY admission_id, snapshot_time ORDER BY time DESC, current_service DESC NULLS LAST
    ) = 1
)
SELECT admission_id, snapshot_time, (epoch_us(snapshot_time) - epoch_us(admission_time)) / 3.6e9 AS elapsed_hours,
       coalesce(ordered, 0) AS medications_ordered, coalesce(given, 0) AS medications_given,
       coalesce(recent, 0) AS recent_medications, coalesce(performed.performed, 0) AS procedure_count, current_service,
       (epoch_us(discharge_time) - epoch_us(snapshot_time)) / 3.6e9 AS remaining_hours
FROM midnights
LEFT JOIN medications USING (admission_id, snapshot_time)
LEFT JOIN performed USING (admission_id, snapshot_time)
LEFT JOIN services USING (admission_id, snapshot_time)
