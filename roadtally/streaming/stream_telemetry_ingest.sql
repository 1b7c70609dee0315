SELECT source, local_date, count(*) AS row_count,
    count(*) FILTER (folder_date > local_date) AS late_rows, count(DISTINCT vehicle_id) AS vehicles
FROM ({{telemetry_rows}})
WHERE source NOT IN ('collision', 'warning_light')
GROUP BY ALL
