SELECT chart_time::DATE AS chart_date, count(*) AS events, count(*) FILTER (given) AS given_events,
       count(*) FILTER (delay > 0) AS delayed_events, count(*) FILTER (recording < 0) AS stored_early,
       avg(delay) / 6e7 AS mean_delay_minutes
FROM $medication_events WHERE chart_time IS NOT NULL
GROUP BY chart_date
