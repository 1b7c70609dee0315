SELECT vehicle_id, timestamp AS change_time,
    lag(max(dct_count)) OVER (PARTITION BY vehicle_id ORDER BY timestamp) AS previous_count,
    max(dct_count) AS new_count, if(new_count > previous_count, 'raised', 'cleared') AS kind
FROM engine_status
WHERE dct_count IS NOT NULL AND {{is_timely}}
GROUP BY vehicle_id, timestamp
QUALIFY new_count != previous_count
