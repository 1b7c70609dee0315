WITH marked AS (
    SELECT *, timestamp - INTERVAL 300 SECOND
        > lag(timestamp) OVER (PARTITION BY vehicle_id ORDER BY timestamp) AS cut
    FROM ({{moving_readings}})
    WHERE isfinite(vehicle_speed) AND {{is_timely}}
), numbered AS (
    SELECT *, count(cut OR NULL) OVER (PARTITION BY vehicle_id ORDER BY timestamp) AS session
    FROM marked
)
SELECT vehicle_id, min(timestamp) AS start_time, max(timestamp) AS end_time, count(*) AS readings,
    avg(vehicle_speed) AS avg_speed, max(vehicle_speed) AS max_speed
FROM numbered
GROUP BY vehicle_id, session
