SELECT floor(latitude * 128)::BIGINT AS cell_lat, floor(longitude * 128)::BIGINT AS cell_lon,
    count(*) FILTER (source IS NULL) AS fixes,
    count(DISTINCT vehicle_id) FILTER (source IS NULL) AS vehicles,
    count(*) FILTER (source = 'sudden_acceleration') AS accelerations,
    count(*) FILTER (source = 'collision') AS collisions
FROM (FROM ({{position_fixes}}) UNION ALL BY NAME FROM ({{located_events}}))
GROUP BY ALL
