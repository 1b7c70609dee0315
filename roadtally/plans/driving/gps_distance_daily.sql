WITH legs AS (
    SELECT vehicle_id, timestamp, epoch(timestamp - lag(timestamp) OVER series) AS gap,
        2 * 6371 * asin(sqrt(least(1,
            sin(radians(latitude - lag(latitude) OVER series) / 2) ** 2
            + cos(radians(latitude)) * cos(radians(lag(latitude) OVER series))
                * sin(radians(longitude - lag(longitude) OVER series) / 2) ** 2
        ))) AS km
    FROM ({{position_fixes}})
    WINDOW series AS (PARTITION BY vehicle_id ORDER BY timestamp)
), by_position AS (
    SELECT vehicle_id, (timestamp + INTERVAL 9 HOUR)::DATE AS local_date, count(*) AS fixes,
        count(*) FILTER (gap <= 600 AND km / gap * 3600 > 300) AS jumps,
        ifnull(sum(km) FILTER (gap <= 600 AND km / gap * 3600 <= 300), 0) AS gps_km
    FROM legs
    GROUP BY ALL
), by_odometer AS (
    SELECT vehicle_id, (timestamp + INTERVAL 9 HOUR)::DATE AS local_date,
        max(total_distance) - min(total_distance) AS odometer_km
    FROM engine_status
    WHERE total_distance > 0
    GROUP BY ALL
)
FROM by_position LEFT JOIN by_odometer USING (vehicle_id, local_date)
