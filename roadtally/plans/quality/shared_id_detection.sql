WITH slots AS (
    SELECT vehicle_id, time_bucket(INTERVAL 5 MINUTE, timestamp) AS slot,
        max(latitude) - min(latitude) > 0.25 OR max(longitude) - min(longitude) > 0.25 AS split
    FROM ({{valid_positions}})
    GROUP BY ALL
)
SELECT vehicle_id, count(*) AS slots, count(*) FILTER (split) AS split_slots,
    avg(split::INTEGER) AS split_share,
    min(slot) FILTER (split) AS first_split, max(slot) FILTER (split) AS last_split
FROM slots
GROUP BY vehicle_id
HAVING bool_or(split)
