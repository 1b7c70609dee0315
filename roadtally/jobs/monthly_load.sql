SELECT source, local_date, count(*) AS row_count,
    min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp
FROM ({{telemetry_rows}})
WHERE source IN ('engine_status', 'sudden_acceleration', 'realtime_data')
    AND (last_day(folder_date) = DATE '2024-02-29'
        OR folder_date < DATE '2024-02-15'
        AND last_day(local_date) IS DISTINCT FROM DATE '2024-02-29')
GROUP BY ALL
