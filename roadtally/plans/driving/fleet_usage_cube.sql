SELECT date_trunc('month', local_time)::DATE AS local_month, isodow(local_time) AS weekday,
    hour(local_time) NOT BETWEEN 6 AND 19 AS night,
    count(*) AS readings, count(DISTINCT vehicle_id) AS vehicles,
    avg(vehicle_speed) AS avg_speed, max(vehicle_speed) AS max_speed
FROM (SELECT *, timestamp + INTERVAL 9 HOUR AS local_time FROM ({{moving_readings}}))
WHERE timestamp IS NOT NULL AND isfinite(vehicle_speed)
GROUP BY CUBE (local_month, weekday, night)
HAVING count(*) > 0
