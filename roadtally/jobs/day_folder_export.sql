SELECT if(source LIKE '%_data', replace(source, '_data', ''), 'event/' || source)
        || strftime(folder_date, '/year=%Y/month=%m/day=%d') AS path,
    count(*) AS row_count, count(DISTINCT vehicle_id) AS vehicles,
    min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp
FROM ({{telemetry_rows}})
GROUP BY ALL
