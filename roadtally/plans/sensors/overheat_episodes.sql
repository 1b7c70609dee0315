WITH points AS (
    SELECT vehicle_id, timestamp, max(coolant_temp) AS degrees,
        degrees < 100 OR timestamp - INTERVAL 120 SECOND
            > lag(timestamp) OVER (PARTITION BY vehicle_id ORDER BY timestamp) AS cut
    FROM realtime_data
    WHERE vehicle_id IS NOT NULL AND timestamp IS NOT NULL AND isfinite(coolant_temp)
    GROUP BY vehicle_id, timestamp
), numbered AS (
    SELECT *, count(cut OR NULL) OVER (PARTITION BY vehicle_id ORDER BY timestamp) AS stretch
    FROM points
), overheated AS (
    FROM numbered
    QUALIFY max(degrees) OVER (PARTITION BY vehicle_id, stretch ORDER BY timestamp) >= 105
)
SELECT vehicle_id, min(timestamp) AS start_time, max(timestamp) AS end_time, count(*) AS readings,
    max(degrees) AS peak_temp
FROM overheated
GROUP BY vehicle_id, stretch
