SELECT vehicle_id, analysis_date, final_score,
    avg(final_score) OVER last_7 AS mean_7d, count(*) OVER last_7 AS days_7d,
    avg(final_score) OVER last_30 AS mean_30d, count(*) OVER last_30 AS days_30d,
    lag(analysis_date) OVER history AS previous_date,
    lag(final_score) OVER history AS previous_score
FROM vehicle_score_daily
WHERE isfinite(final_score)
WINDOW history AS (PARTITION BY vehicle_id ORDER BY analysis_date),
    last_7 AS (history RANGE INTERVAL 6 DAY PRECEDING),
    last_30 AS (history RANGE INTERVAL 29 DAY PRECEDING)
