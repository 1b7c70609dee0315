SELECT DATE '2024-03-05' - folder_date > 31 AS archived, vehicle_id,
    date_trunc('hour', timestamp) AS hour_start,
    count(*) AS readings,
    count(*) FILTER (moving) AS moving_readings,
    avg(vehicle_speed) FILTER (moving) AS avg_speed,
    max(vehicle_speed) FILTER (moving) AS max_speed,
    avg(engine_rpm) FILTER (driving) AS avg_rpm,
    avg(brake_pressure) FILTER (driving AND isfinite(brake_pressure)) AS avg_brake_pressure
FROM (
    SELECT *,
        engine_status_ignition = 'ON' AND isfinite(vehicle_speed) AND vehicle_speed > 1 AS moving,
        moving AND gear_position_mode = 'D' AS driving
    FROM realtime_data
)
GROUP BY ALL
