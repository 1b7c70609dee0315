SELECT source, folder_date,
    CASE
        WHEN strlen(vehicle_id) > 128 OR strlen(engine_status_ignition) > 16
            OR strlen(gear_position_mode) > 16 OR strlen(side_brake_status) > 8
            OR strlen(type) > 32 THEN 'too_long'
        WHEN timestamp IS NULL THEN 'no_timestamp'
        WHEN ifnull(vehicle_id, '') = '' THEN 'no_vehicle'
        ELSE 'ok'
    END AS status,
    count(*) AS row_count
FROM (
    SELECT 'realtime_data' AS source, * FROM realtime_data
    UNION ALL BY NAME SELECT 'periodic_data' AS source, * FROM periodic_data
    UNION ALL BY NAME SELECT 'engine_status' AS source, * FROM engine_status
    UNION ALL BY NAME SELECT 'sudden_acceleration' AS source, * FROM sudden_acceleration
    UNION ALL BY NAME SELECT 'collision' AS source, * FROM collision
    UNION ALL BY NAME SELECT 'warning_light' AS source, * FROM warning_light
)
GROUP BY ALL
