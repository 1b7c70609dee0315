WITH cells AS MATERIALIZED (
    SELECT row_id, sensor, if(isfinite(reading), reading, NULL) AS value
    FROM (SELECT *, row_number() OVER () AS row_id FROM periodic_data)
        UNPIVOT INCLUDE NULLS
        (reading FOR sensor IN (COLUMNS(* EXCLUDE (row_id, vehicle_id, timestamp, folder_date))))
    WHERE NOT starts_with(sensor, 'location_')
)
SELECT a.sensor AS sensor_a, b.sensor AS sensor_b, count(a.value + b.value) AS pair_count,
    nullif(corr(a.value, b.value), 'NaN') AS correlation
FROM cells AS a
JOIN cells AS b ON a.row_id = b.row_id AND a.sensor < b.sensor
GROUP BY ALL
