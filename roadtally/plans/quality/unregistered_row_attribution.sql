WITH numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS number, vehicle_id, timestamp, total_distance,
        transmission_gear_change_count AS gears, suspension_shock_count AS shocks,
        coalesce(vehicle_id, '') IN ('', 'VH-00000000') AS unregistered
    FROM engine_status
), points AS (
    SELECT vehicle_id AS owner, timestamp AS t, max(total_distance) AS d, max(gears) AS g,
        max(shocks) AS s
    FROM numbered
    WHERE NOT unregistered AND timestamp IS NOT NULL AND total_distance > 0
        AND gears IS NOT NULL AND shocks IS NOT NULL
    GROUP BY ALL
), spans AS (
    SELECT *, lead(t) OVER w AS t2, lead(d) OVER w AS d2, lead(g) OVER w AS g2, lead(s) OVER w AS s2
    FROM points
    WINDOW w AS (PARTITION BY owner ORDER BY t)
)
SELECT vehicle_id, timestamp, total_distance, count(DISTINCT owner) AS candidates,
    CASE WHEN candidates = 1 THEN min(owner) END AS attributed_id
FROM (FROM numbered WHERE unregistered)
LEFT JOIN spans ON timestamp BETWEEN t AND t2 AND total_distance BETWEEN d AND d2
    AND gears BETWEEN g AND g2 AND shocks BETWEEN s AND s2
GROUP BY number, vehicle_id, timestamp, total_distance
