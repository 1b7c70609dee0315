WITH points AS (
    SELECT vehicle_id, sensor, timestamp, max(value) AS value
    FROM realtime_data UNPIVOT (value FOR sensor IN (coolant_temp, engine_temp))
    WHERE vehicle_id IS NOT NULL AND timestamp IS NOT NULL
        AND engine_status_ignition = 'ON' AND isfinite(value)
    GROUP BY ALL
), marked AS (
    SELECT *, value = lag(value) OVER series
        AND timestamp <= lag(timestamp) OVER series + INTERVAL 120 SECOND AS continues
    FROM points
    WINDOW series AS (PARTITION BY vehicle_id, sensor ORDER BY timestamp)
), numbered AS (
    SELECT *, count(if(continues, NULL, 1))
        OVER (PARTITION BY vehicle_id, sensor ORDER BY timestamp) AS run
    FROM marked
)
SELECT vehicle_id, sensor, min(timestamp) AS start_time, max(timestamp) AS end_time,
    max(value) AS stuck_value, count(*) AS readings
FROM numbered
GROUP BY vehicle_id, sensor, run
HAVING count(*) >= 10
