WITH slow AS (
    SELECT vehicle_id, timestamp AS periodic_time,
        max(battery_voltage) FILTER (isfinite(battery_voltage)) AS battery_voltage,
        max(temperature_ambient) FILTER (isfinite(temperature_ambient)) AS temperature_ambient,
        max(fuel_level) FILTER (isfinite(fuel_level)) AS fuel_level,
        lead(timestamp, 1, 'infinity') OVER (PARTITION BY vehicle_id ORDER BY timestamp) AS replaced
    FROM periodic_data
    WHERE timestamp IS NOT NULL
    GROUP BY 1, 2
)
SELECT fast.vehicle_id, timestamp, vehicle_speed, engine_rpm,
    periodic_time, battery_voltage, temperature_ambient, fuel_level
FROM realtime_data AS fast
LEFT JOIN slow ON slow.vehicle_id = fast.vehicle_id AND timestamp < replaced
    AND timestamp BETWEEN periodic_time AND periodic_time + INTERVAL 300 SECOND
