WITH calendar AS (
    SELECT unnest(generate_series(min(admission_time)::DATE, max(discharge_time)::DATE, INTERVAL 1 DAY)) AS dawn
    FROM $finished_stays
)
SELECT dawn::DATE AS census_date, count(*) FILTER (admission_time >= dawn) AS admissions,
       count(*) FILTER (discharge_time < dusk) AS discharges,
       count(*) FILTER (discharge_time >= dusk) AS occupied_at_end,
       coalesce(sum(epoch_us(least(discharge_time, dusk)) - epoch_us(greatest(admission_time, dawn)))
                FILTER (admission_id IS NOT NULL), 0) / 3.6e9 AS bed_hours
FROM (SELECT dawn, dawn + INTERVAL 1 DAY AS dusk FROM calendar)
LEFT JOIN $finished_stays ON admission_time < dusk AND discharge_time >= dawn
GROUP BY dawn
