WITH marked AS (
    SELECT *, timestamp - INTERVAL 10 MINUTE
        > lag(timestamp) OVER (PARTITION BY vehicle_id, type ORDER BY timestamp) AS cut
    FROM ({{warning_reports}})
), numbered AS (
    SELECT *, 1 + count(cut OR NULL) OVER (PARTITION BY vehicle_id, type ORDER BY timestamp)
        AS episode_number
    FROM marked
)
SELECT vehicle_id, type, min(timestamp) AS start_time, max(timestamp) AS end_time,
    count(*) AS reports, episode_number,
    epoch(start_time - lag(end_time) OVER (PARTITION BY vehicle_id, type ORDER BY episode_number))
        / 3600 AS hours_since_previous
FROM numbered
GROUP BY vehicle_id, type, episode_number
