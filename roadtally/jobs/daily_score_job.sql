WITH realtime_data AS (FROM realtime_data WHERE folder_date = DATE '2024-01-20'),
periodic_data AS (FROM periodic_data WHERE folder_date = DATE '2024-01-20'),
engine_status AS (FROM engine_status WHERE folder_date = DATE '2024-01-20'),
sudden_acceleration AS (FROM sudden_acceleration WHERE folder_date = DATE '2024-01-20'),
delivered AS (
    FROM ({{daily_score_backfill}})
    WHERE analysis_date = DATE '2024-01-20' AND vehicle_id IS NOT NULL
)
FROM vehicle_score_daily ANTI JOIN delivered USING (vehicle_id, analysis_date)
UNION ALL BY NAME
FROM delivered
