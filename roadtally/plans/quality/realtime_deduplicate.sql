SELECT *,
    vehicle_id IS NOT NULL AND timestamp IS NOT NULL
        AND count(*) OVER (PARTITION BY vehicle_id, timestamp) > 1 AS conflicting
FROM (
    SELECT * EXCLUDE (folder_date), min(folder_date) AS folder_date, count(*) AS copies
    FROM realtime_data
    GROUP BY ALL
)
