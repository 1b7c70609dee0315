-- Who sent each row of the six feeds, when, and on which day it arrived.
SELECT *, (timestamp + INTERVAL 9 HOUR)::DATE AS local_date
FROM (
    SELECT 'realtime_data' AS source, vehicle_id, timestamp, folder_date FROM realtime_data
    UNION ALL SELECT 'periodic_data', vehicle_id, timestamp, folder_date FROM periodic_data
    UNION ALL SELECT 'engine_status', vehicle_id, timestamp, folder_date FROM engine_status
    UNION ALL SELECT 'sudden_acceleration', vehicle_id, timestamp, folder_date
        FROM sudden_acceleration
    UNION ALL SELECT 'collision', vehicle_id, timestamp, folder_date FROM collision
    UNION ALL SELECT 'warning_light', vehicle_id, timestamp, folder_date FROM warning_light
)
