WITH classes AS (
    SELECT vehicle_id, date_trunc('month', timestamp + INTERVAL 9 HOUR)::DATE AS local_month,
        floor(vehicle_speed / 20)::BIGINT * 20 AS speed_from,
        floor(engine_rpm / 500)::BIGINT * 500 AS rpm_from, count(*) AS readings
    FROM ({{driving_readings}})
    WHERE vehicle_id IS NOT NULL AND timestamp IS NOT NULL
        AND vehicle_speed < 255 AND engine_rpm IS NOT NULL
    GROUP BY ALL
)
SELECT *, readings / sum(readings) OVER (PARTITION BY vehicle_id, local_month) AS share
FROM classes
