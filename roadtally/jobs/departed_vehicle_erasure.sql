WITH all_rows AS (
    SELECT source, folder_date AS slice_date, vehicle_id, folder_date >= DATE '2024-02-04' AS recent
    FROM ({{telemetry_rows}})
    UNION ALL SELECT 'vehicle_score_daily', analysis_date, vehicle_id, false
        FROM vehicle_score_daily
    UNION ALL SELECT 'driving_habit_monthly', analysis_month, vehicle_id, false
        FROM driving_habit_monthly
), named AS (
    SELECT *, translate(trim(split_part(coalesce(vehicle_id, ''), '|', 1), ' '),
        'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS vehicle
    FROM all_rows
), judged AS (
    SELECT *, vehicle IN ('', 'VH-00000000') OR bool_or(recent) OVER (PARTITION BY vehicle) AS kept
    FROM named
)
SELECT source, slice_date, count(*) FILTER (NOT kept) AS erased_rows,
    count(*) FILTER (kept) AS kept_rows, count(DISTINCT vehicle_id) FILTER (kept) AS kept_ids
FROM judged
GROUP BY ALL
