WITH heard AS (
    SELECT DISTINCT vehicle_id, timestamp
    FROM ({{telemetry_rows}})
    WHERE source IN ('realtime_data', 'periodic_data', 'engine_status')
        AND vehicle_id IS NOT NULL AND folder_date - local_date BETWEEN 0 AND 30
)
SELECT vehicle_id, timestamp AS gap_start,
    lead(timestamp) OVER (PARTITION BY vehicle_id ORDER BY timestamp) AS gap_end,
    epoch(ifnull(gap_end, max(timestamp) OVER ()) - timestamp) / 3600 AS gap_hours
FROM heard
QUALIFY gap_hours > 72
