WITH low AS (
    SELECT vehicle_id, analysis_date, final_score FROM vehicle_score_daily WHERE final_score < 80
), starts AS (
    SELECT low.vehicle_id, low.analysis_date AS start_date
    FROM low ANTI JOIN low AS eve
        ON eve.vehicle_id = low.vehicle_id AND eve.analysis_date = low.analysis_date - 1
), latest AS (
    SELECT vehicle_id, max(analysis_date) AS latest_date FROM vehicle_score_daily GROUP BY ALL
)
SELECT low.vehicle_id, start_date, max(analysis_date) AS end_date, count(*) AS streak_days,
    min(final_score) AS min_score, avg(final_score) AS mean_score,
    max(analysis_date) = max(latest_date) AS ongoing
FROM low
ASOF JOIN starts ON starts.vehicle_id = low.vehicle_id AND analysis_date >= start_date
JOIN latest ON latest.vehicle_id = low.vehicle_id
GROUP BY 1, 2
HAVING count(*) >= 3
