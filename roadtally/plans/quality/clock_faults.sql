WITH judged AS (
    SELECT vehicle_id, folder_date, folder_date - local_date AS lag,
        count(*) OVER (PARTITION BY vehicle_id) AS all_rows,
        CASE
            WHEN timestamp IS NULL THEN 'undated'
            WHEN year(local_date) = 1970 THEN 'reset_to_1970'
            WHEN (lag % 7168 + 7168) % 7168 <= 30 THEN 'gps_week_rollover'
            WHEN lag < 0 THEN 'ahead'
            ELSE 'far_behind'
        END AS fault
    FROM ({{telemetry_rows}})
    WHERE vehicle_id IS NOT NULL
)
SELECT vehicle_id, fault, count(*) AS row_count, min(folder_date) AS first_arrival,
    max(folder_date) AS last_arrival, count(*) / max(all_rows) AS share_of_rows
FROM judged
WHERE (lag BETWEEN 0 AND 30) IS NOT TRUE
GROUP BY ALL
