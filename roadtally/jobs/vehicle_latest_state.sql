WITH readings AS (
    SELECT vehicle_id, timestamp, folder_date, fuel_level, battery_voltage FROM periodic_data
    UNION ALL BY NAME
    SELECT vehicle_id, timestamp, folder_date, total_distance, engine_status_ignition
    FROM engine_status
)
SELECT vehicle_id, max(timestamp) AS last_seen,
    last(fuel_level ORDER BY timestamp, fuel_level) FILTER (NOT isnan(fuel_level)) AS fuel_level,
    last(battery_voltage ORDER BY timestamp, battery_voltage)
        FILTER (NOT isnan(battery_voltage)) AS battery_voltage,
    last(total_distance ORDER BY timestamp, total_distance)
        FILTER (total_distance IS NOT NULL) AS total_distance,
    last(engine_status_ignition ORDER BY timestamp, engine_status_ignition)
        FILTER (engine_status_ignition IS NOT NULL) AS engine_status_ignition
FROM readings
WHERE vehicle_id IS NOT NULL AND (timestamp + INTERVAL 9 HOUR)::DATE <= folder_date
GROUP BY vehicle_id
