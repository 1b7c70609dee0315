WITH trips AS (
    SELECT vehicle_id, (timestamp + INTERVAL 9 HOUR)::DATE AS local_date,
        min(timestamp) AS start_time, max(timestamp) AS end_time, count(*) AS on_rows,
        count(*) FILTER (hour(timestamp + INTERVAL 9 HOUR) NOT BETWEEN 6 AND 19) AS night_rows
    FROM engine_status
    WHERE engine_status_ignition = 'ON' AND timestamp IS NOT NULL
    GROUP BY ALL
)
SELECT vehicle_id, local_date,
    rank() OVER (PARTITION BY vehicle_id, last_day(local_date) ORDER BY start_time) AS trip_id,
    start_time, end_time,
    (floor(epoch(end_time)) - floor(epoch(start_time)))::BIGINT AS trip_seconds,
    on_rows, night_rows
FROM trips
