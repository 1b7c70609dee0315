WITH happenings AS (
    SELECT source, vehicle_id, timestamp FROM ({{telemetry_rows}})
    UNION ALL BY NAME
    SELECT vehicle_id, timestamp, vehicle_speed
    FROM ({{moving_readings}})
    WHERE isfinite(vehicle_speed)
)
SELECT trips.vehicle_id, local_date, start_time, end_time,
    count(*) FILTER (source = 'realtime_data') AS readings,
    count(vehicle_speed) AS moving_readings,
    avg(vehicle_speed) AS avg_speed, max(vehicle_speed) AS max_speed,
    count(*) FILTER (source = 'sudden_acceleration') AS accelerations,
    count(*) FILTER (source = 'collision') AS collisions
FROM ({{day_trips}}) AS trips
LEFT JOIN happenings
    ON happenings.vehicle_id = trips.vehicle_id AND timestamp BETWEEN start_time AND end_time
WHERE trips.vehicle_id IS NOT NULL
GROUP BY ALL
