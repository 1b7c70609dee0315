WITH others AS (
    SELECT site.vehicle_id, site.timestamp AS collision_time, site.latitude, site.longitude,
        fix.vehicle_id AS other_id,
        2 * 6371000 * asin(sqrt(least(1,
            sin(radians(fix.latitude - site.latitude) / 2) ** 2
            + cos(radians(fix.latitude)) * cos(radians(site.latitude))
                * sin(radians(fix.longitude - site.longitude) / 2) ** 2
        ))) AS metres
    FROM ({{located_events}}) AS site
    LEFT JOIN ({{position_fixes}}) AS fix ON fix.vehicle_id != site.vehicle_id
        AND fix.timestamp >= site.timestamp - INTERVAL 600 SECOND
        AND fix.timestamp <= site.timestamp + INTERVAL 600 SECOND
    WHERE source = 'collision' AND site.latitude IS NOT NULL
)
SELECT vehicle_id, collision_time, latitude, longitude,
    count(DISTINCT other_id) FILTER (metres <= 1000) AS nearby_vehicles,
    min(metres) FILTER (metres <= 1000) AS nearest_metres
FROM others
GROUP BY ALL
