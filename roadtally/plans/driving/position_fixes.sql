-- One position per vehicle and timestamp.
FROM ({{valid_positions}})
QUALIFY row_number() OVER (PARTITION BY vehicle_id, timestamp ORDER BY latitude, longitude) = 1
