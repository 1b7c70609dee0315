WITH new_scores AS (
    WITH realtime_data AS (FROM realtime_data WHERE folder_date = DATE '2024-02-29'),
    periodic_data AS (FROM periodic_data WHERE folder_date = DATE '2024-02-29'),
    engine_status AS (FROM engine_status WHERE folder_date = DATE '2024-02-29'),
    sudden_acceleration AS (FROM sudden_acceleration WHERE folder_date = DATE '2024-02-29')
    FROM ({{daily_score_backfill}}) WHERE vehicle_id IS NOT NULL
), last_scores AS (
    SELECT vehicle_id, final_score
    FROM (
        FROM vehicle_score_daily ANTI JOIN new_scores USING (vehicle_id, analysis_date)
        UNION ALL BY NAME
        FROM new_scores
    )
    WHERE analysis_date = DATE '2024-02-29'
), habits AS (
    SELECT * EXCLUDE (analysis_month)
    FROM ({{monthly_habit_job}})
    WHERE analysis_month = DATE '2024-02-01'
)
FROM last_scores FULL JOIN habits USING (vehicle_id)
