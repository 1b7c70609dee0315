WITH events AS (
    SELECT vehicle_id, timestamp, engine_status_ignition = 'OFF' AS off,
        max(total_distance) FILTER (total_distance > 0) AS odometer
    FROM engine_status
    WHERE vehicle_id IS NOT NULL AND timestamp IS NOT NULL
        AND engine_status_ignition IN ('ON', 'OFF')
    GROUP BY ALL
), marked AS (
    SELECT *, lag(off) OVER series OR timestamp > lag(timestamp) OVER series + INTERVAL 30 MINUTE
        AS cut
    FROM events
    WINDOW series AS (PARTITION BY vehicle_id ORDER BY timestamp, off)
), numbered AS (
    SELECT *, count(cut OR NULL) OVER (PARTITION BY vehicle_id ORDER BY timestamp, off) AS trip
    FROM marked
)
SELECT vehicle_id, min(timestamp) AS start_time, max(timestamp) AS end_time,
    epoch(end_time - start_time) AS duration_seconds, count(*) AS event_count,
    bool_or(off) AS closed, max(odometer) - min(odometer) AS distance_km
FROM numbered
GROUP BY vehicle_id, trip
HAVING bool_or(NOT off)
