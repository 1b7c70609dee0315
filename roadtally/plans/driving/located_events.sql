-- Each distinct sudden acceleration and collision, at its vehicle's nearest fix if there is one.
WITH events AS (
    SELECT DISTINCT source, vehicle_id, timestamp
    FROM ({{telemetry_rows}})
    WHERE source IN ('sudden_acceleration', 'collision')
        AND vehicle_id IS NOT NULL AND timestamp IS NOT NULL
)
SELECT events.*, latitude, longitude
FROM events
LEFT JOIN ({{position_fixes}}) AS fixes
    ON fixes.vehicle_id = events.vehicle_id
    AND abs(epoch(fixes.timestamp - events.timestamp)) <= 300
QUALIFY row_number() OVER (
    PARTITION BY source, events.vehicle_id, events.timestamp
    ORDER BY abs(epoch_us(fixes.timestamp) - epoch_us(events.timestamp)), fixes.timestamp
) = 1
