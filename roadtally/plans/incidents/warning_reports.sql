-- The distinct, complete reports of warning lights.
SELECT DISTINCT vehicle_id, type, timestamp
FROM warning_light
WHERE vehicle_id IS NOT NULL AND type IS NOT NULL AND timestamp IS NOT NULL
