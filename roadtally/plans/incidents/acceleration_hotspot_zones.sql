WITH RECURSIVE hot AS (
    SELECT floor(latitude * 512)::BIGINT AS cell_lat, floor(longitude * 512)::BIGINT AS cell_lon,
        count(*) AS event_count
    FROM ({{located_events}})
    WHERE source = 'sudden_acceleration' AND latitude IS NOT NULL
    GROUP BY 1, 2
    QUALIFY count(*) >= avg(count(*)) OVER ()
), reachable AS (
    SELECT cell_lat, cell_lon, cell_lat AS to_lat, cell_lon AS to_lon, event_count AS events
    FROM hot
    UNION
    SELECT reachable.cell_lat, reachable.cell_lon, hot.cell_lat, hot.cell_lon, hot.event_count
    FROM reachable
    JOIN hot ON hot.cell_lat BETWEEN to_lat - 1 AND to_lat + 1
        AND hot.cell_lon BETWEEN to_lon - 1 AND to_lon + 1
)
SELECT cell_lat, cell_lon, event_count, min(to_lat) AS zone_lat,
    first(to_lon ORDER BY to_lat, to_lon) AS zone_lon,
    count(*) AS zone_cells, sum(events)::BIGINT AS zone_events
FROM hot
JOIN reachable USING (cell_lat, cell_lon)
GROUP BY ALL
