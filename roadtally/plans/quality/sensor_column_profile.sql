WITH cells AS (
    SELECT 'realtime_data' AS source, column_name, value
    FROM realtime_data UNPIVOT INCLUDE NULLS
        (value FOR column_name IN (COLUMNS('speed|rpm|throttle|gear$|temp$|pressure')))
    UNION ALL
    SELECT 'periodic_data', column_name, value
    FROM periodic_data UNPIVOT INCLUDE NULLS
        (value FOR column_name IN (COLUMNS(* EXCLUDE (vehicle_id, timestamp, folder_date))))
    UNION ALL
    SELECT 'engine_status', column_name, value
    FROM engine_status UNPIVOT INCLUDE NULLS
        (value FOR column_name IN (COLUMNS('speed|inclination|_count$|_cont$|distance')))
    UNION ALL
    SELECT 'sudden_acceleration', column_name, value
    FROM sudden_acceleration UNPIVOT INCLUDE NULLS
        (value FOR column_name IN (vehicle_speed, throttle_position))
    UNION ALL
    SELECT 'collision', 'damage', damage FROM collision
)
SELECT source, column_name, count(*) AS row_count,
    count(*) FILTER (value IS NULL) AS null_count,
    count(*) FILTER (NOT isfinite(value)) AS non_finite_count,
    count(DISTINCT finite) AS distinct_count, min(finite) AS min_value, max(finite) AS max_value,
    avg(finite) AS mean_value, stddev_pop(finite) AS stddev_value
FROM (SELECT *, if(isfinite(value), value, NULL) AS finite FROM cells)
GROUP BY ALL
