WITH realtime_data AS (FROM realtime_data WHERE last_day(folder_date) = DATE '2024-02-29'),
engine_status AS (FROM engine_status WHERE last_day(folder_date) = DATE '2024-02-29'),
sudden_acceleration AS (FROM sudden_acceleration WHERE last_day(folder_date) = DATE '2024-02-29'),
delivered AS (
    FROM ({{monthly_habit_backfill}})
    WHERE analysis_month = DATE '2024-02-01' AND vehicle_id IS NOT NULL
)
FROM driving_habit_monthly ANTI JOIN delivered USING (vehicle_id, analysis_month)
UNION ALL BY NAME
FROM delivered
