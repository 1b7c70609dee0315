-- The periodic rows that say who was where and when.
SELECT vehicle_id, timestamp, location_latitude AS latitude, location_longitude AS longitude
FROM periodic_data
WHERE vehicle_id IS NOT NULL AND timestamp IS NOT NULL
    AND abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude != 0 OR longitude != 0)
