SELECT vehicle_id, window_start, window_start + INTERVAL 30 MINUTE AS window_end,
    count(*) AS event_count, max(vehicle_speed) FILTER (isfinite(vehicle_speed)) AS max_speed
FROM (
    SELECT *,
        time_bucket(INTERVAL 10 MINUTE, timestamp) - to_minutes(unnest([0, 10, 20])) AS window_start
    FROM sudden_acceleration
    WHERE {{is_timely}}
)
GROUP BY vehicle_id, window_start
HAVING count(*) > 3
