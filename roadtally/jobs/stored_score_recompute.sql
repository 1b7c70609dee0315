WITH features AS (SELECT *, 30 AS brake_pressure FROM vehicle_score_daily)
SELECT vehicle_id, analysis_date, features.final_score AS previous_final_score,
    scores.* EXCLUDE (vehicle_id, analysis_date)
FROM features
JOIN ({{feature_scores}}) AS scores USING (vehicle_id, analysis_date)
