WITH points AS (
    SELECT vehicle_id, timestamp, counter, max(value) AS value
    FROM engine_status UNPIVOT (value FOR counter IN (COLUMNS('_count$|_cont$|_distance$')))
    WHERE vehicle_id IS NOT NULL AND timestamp IS NOT NULL
    GROUP BY ALL
), steps AS (
    SELECT *,
        lag(value, 1, value) OVER (PARTITION BY vehicle_id, counter ORDER BY timestamp) AS last
    FROM points
)
SELECT vehicle_id, (timestamp + INTERVAL 9 HOUR)::DATE AS local_date, counter,
    sum(if(value < last, value, value - last))::BIGINT AS increase,
    count(*) FILTER (value < last) AS resets,
    max(value) - min(value) AS plain_range
FROM steps
GROUP BY ALL
