WITH marked AS (
    SELECT *, timestamp - INTERVAL 10 MINUTE
        > lag(timestamp) OVER (PARTITION BY vehicle_id ORDER BY timestamp) AS cut
    FROM ({{position_fixes}})
), numbered AS (
    SELECT *, count(cut OR NULL) OVER (PARTITION BY vehicle_id ORDER BY timestamp) AS journey,
        floor(latitude * 32)::BIGINT AS lat, floor(longitude * 32)::BIGINT AS lon
    FROM marked
), journeys AS (
    SELECT vehicle_id, epoch(max(timestamp) - min(timestamp)) / 60 AS duration,
        arg_min(lat, timestamp) AS origin_lat, arg_min(lon, timestamp) AS origin_lon,
        arg_max(lat, timestamp) AS destination_lat, arg_max(lon, timestamp) AS destination_lon
    FROM numbered
    GROUP BY vehicle_id, journey
    HAVING count(*) >= 2
)
SELECT origin_lat, origin_lon, destination_lat, destination_lon, count(*) AS journeys,
    count(DISTINCT vehicle_id) AS vehicles, median(duration) AS median_minutes
FROM journeys
GROUP BY ALL
