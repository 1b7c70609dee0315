-- Realtime readings taken while moving with the ignition on.
SELECT *
FROM realtime_data
WHERE engine_status_ignition = 'ON' AND vehicle_speed > 1 AND NOT isnan(vehicle_speed)
