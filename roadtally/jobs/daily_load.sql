SELECT source, local_date, count(*) AS row_count,
    min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp
FROM ({{telemetry_rows}})
WHERE source NOT IN ('collision', 'warning_light')
    AND (folder_date = DATE '2024-01-20'
        OR folder_date < DATE '2024-01-20' AND local_date IS DISTINCT FROM DATE '2024-01-20')
GROUP BY ALL
