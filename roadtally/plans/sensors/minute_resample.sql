WITH points AS (
    SELECT vehicle_id, sensor, timestamp, max(reading) AS value,
        lead(timestamp) OVER series AS next_time, lead(value) OVER series AS next_value
    FROM periodic_data UNPIVOT (reading FOR sensor IN (engine_coolant_temp, battery_voltage))
    WHERE vehicle_id IS NOT NULL AND timestamp IS NOT NULL AND isfinite(reading)
    GROUP BY vehicle_id, sensor, timestamp
    WINDOW series AS (PARTITION BY vehicle_id, sensor ORDER BY timestamp)
), candidates AS (
    SELECT *, date_trunc('minute', timestamp) + to_minutes(unnest(range(11))) AS minute_time
    FROM points
)
SELECT vehicle_id, sensor, minute_time,
    if(minute_time = timestamp, value, value
        + (next_value - value) * epoch(minute_time - timestamp) / epoch(next_time - timestamp)
    ) AS sensor_value
FROM candidates
WHERE minute_time = timestamp
    OR minute_time > timestamp AND minute_time < next_time
    AND next_time <= timestamp + INTERVAL 10 MINUTE
