WITH readings AS (
    SELECT *, avg(value) OVER fleet AS fleet_level, stddev_pop(value) OVER fleet AS spread
    FROM ({{plausible_sensors}}) UNPIVOT (value FOR sensor IN (COLUMNS('_(temp|voltage|output)$')))
    WINDOW fleet AS (PARTITION BY sensor)
), levels AS (
    SELECT episode.vehicle_id, start_time, type, sensor, fleet_level, spread, avg(value) AS level
    FROM ({{warning_episodes}}) AS episode
    JOIN readings ON readings.vehicle_id = episode.vehicle_id
        AND timestamp BETWEEN start_time - INTERVAL 1 HOUR AND start_time
    GROUP BY ALL
)
SELECT type, sensor, count(*) AS episodes, avg(level) AS level_before, fleet_level,
    (level_before - fleet_level) / nullif(spread, 0) AS deviations
FROM levels
GROUP BY type, sensor, fleet_level, spread
