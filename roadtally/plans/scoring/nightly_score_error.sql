WITH delivered AS (
    WITH realtime_data AS (FROM realtime_data WHERE {{is_on_time}}),
    periodic_data AS (FROM periodic_data WHERE {{is_on_time}}),
    engine_status AS (FROM engine_status WHERE {{is_on_time}}),
    sudden_acceleration AS (FROM sudden_acceleration WHERE {{is_on_time}})
    FROM ({{daily_score_backfill}})
)
SELECT * EXCLUDE (unsupported)
FROM ({{score_comparison}})
WHERE analysis_date IN (SELECT analysis_date FROM delivered WHERE vehicle_id IS NOT NULL)
