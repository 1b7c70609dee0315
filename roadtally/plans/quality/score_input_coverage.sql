SELECT vehicle_id, (timestamp + INTERVAL 9 HOUR)::DATE AS local_date,
    count(*) FILTER (source = 'engine_status') AS engine_rows,
    count(*) FILTER (source = 'realtime_data') AS realtime_rows,
    count(*) FILTER (source = 'driving') AS driving_rows,
    count(*) FILTER (source = 'periodic_data') AS periodic_rows,
    count(*) FILTER (source = 'sudden_acceleration') AS acceleration_rows,
    CASE
        WHEN engine_rows = 0 THEN 'unscored'
        WHEN driving_rows = 0 OR periodic_rows = 0 THEN 'defaulted'
        ELSE 'complete'
    END AS status
FROM (
    SELECT source, vehicle_id, timestamp FROM ({{telemetry_rows}})
    UNION ALL
    SELECT 'driving', vehicle_id, timestamp FROM ({{driving_readings}})
)
WHERE vehicle_id IS NOT NULL AND timestamp IS NOT NULL
    AND source NOT IN ('collision', 'warning_light')
GROUP BY 1, 2
