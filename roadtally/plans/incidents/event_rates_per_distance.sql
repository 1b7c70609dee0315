WITH distances AS (
    SELECT vehicle_id, date_trunc('month', timestamp + INTERVAL 9 HOUR)::DATE AS local_month,
        ifnull(max(total_distance) - min(total_distance) FILTER (total_distance > 0), 0)
            AS distance_km
    FROM engine_status
    GROUP BY ALL
), events AS (
    SELECT vehicle_id, date_trunc('month', local_date)::DATE AS local_month,
        count(DISTINCT timestamp) FILTER (source = 'sudden_acceleration') AS accelerations,
        count(DISTINCT timestamp) FILTER (source = 'collision') AS collisions
    FROM ({{telemetry_rows}})
    GROUP BY ALL
)
SELECT *, 1000 * accelerations / nullif(distance_km, 0) AS acceleration_rate,
    1000 * collisions / nullif(distance_km, 0) AS collision_rate,
    1000 * sum(accelerations) FILTER (distance_km > 0) OVER fleet / sum(distance_km) OVER fleet
        AS fleet_acceleration_rate
FROM distances
JOIN events USING (vehicle_id, local_month)
WINDOW fleet AS (PARTITION BY local_month)
