WITH late AS (
    SELECT vehicle_id, local_date AS analysis_date
    FROM ({{telemetry_rows}})
    WHERE source NOT IN ('collision', 'warning_light') AND folder_date > local_date
), delivered AS (
    FROM ({{daily_score_backfill}}) SEMI JOIN late USING (vehicle_id, analysis_date)
)
FROM vehicle_score_daily ANTI JOIN delivered USING (vehicle_id, analysis_date)
UNION ALL BY NAME
FROM delivered
