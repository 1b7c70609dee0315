WITH instants AS (
    SELECT vehicle_id, timestamp, bool_or(engine_status_ignition = 'ON') IS TRUE AS running,
        bool_or(engine_status_ignition = 'ON' AND vehicle_speed > 1 AND isfinite(vehicle_speed))
            IS TRUE AS moving
    FROM realtime_data
    WHERE vehicle_id IS NOT NULL AND timestamp IS NOT NULL
    GROUP BY ALL
), timed AS (
    SELECT *, timestamp + INTERVAL 9 HOUR AS local_time,
        epoch(lead(timestamp) OVER (PARTITION BY vehicle_id ORDER BY timestamp) - timestamp) AS gap,
        if(gap <= 120, gap, 0) AS lasts
    FROM instants
)
SELECT vehicle_id, local_time::DATE AS local_date,
    sum(if(moving, lasts, 0)) AS moving_seconds,
    sum(if(running AND NOT moving, lasts, 0)) AS idle_seconds,
    sum(if(moving AND hour(local_time) NOT BETWEEN 6 AND 19, lasts, 0)) AS night_moving_seconds
FROM timed
GROUP BY ALL
