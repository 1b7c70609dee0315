WITH levels AS (
    SELECT vehicle_id, timestamp, max(fuel_level) AS level,
        level - lag(level) OVER (PARTITION BY vehicle_id ORDER BY timestamp) AS change
    FROM periodic_data
    WHERE vehicle_id IS NOT NULL AND timestamp IS NOT NULL AND fuel_level BETWEEN 0 AND 100
    GROUP BY vehicle_id, timestamp
)
SELECT vehicle_id, (timestamp + INTERVAL 9 HOUR)::DATE AS local_date,
    count(*) FILTER (change > 10) AS refuels,
    ifnull(sum(change) FILTER (change > 10), 0) AS fuel_added,
    ifnull(-sum(change) FILTER (change <= 10), 0) AS fuel_used,
    arg_max(level, timestamp) AS end_level
FROM levels
GROUP BY ALL
