WITH impacts AS (
    SELECT vehicle_id, timestamp AS collision_time, max(damage) FILTER (isfinite(damage)) AS damage
    FROM collision
    WHERE vehicle_id IS NOT NULL AND timestamp IS NOT NULL
    GROUP BY 1, 2
)
FROM impacts,
LATERAL (
    SELECT count(*) AS readings, max(vehicle_speed) AS max_speed,
        last(vehicle_speed ORDER BY timestamp, vehicle_speed) AS last_speed
    FROM realtime_data
    WHERE vehicle_id = impacts.vehicle_id AND isfinite(vehicle_speed)
        AND timestamp BETWEEN collision_time - INTERVAL 300 SECOND AND collision_time
),
LATERAL (
    SELECT count(*) AS accelerations
    FROM sudden_acceleration
    WHERE vehicle_id = impacts.vehicle_id
        AND timestamp BETWEEN collision_time - INTERVAL 300 SECOND AND collision_time
),
LATERAL (
    SELECT ifnull(list(DISTINCT type ORDER BY type), []) AS warning_types
    FROM ({{warning_reports}})
    WHERE vehicle_id = impacts.vehicle_id
        AND timestamp BETWEEN collision_time - INTERVAL 24 HOUR AND collision_time
)
