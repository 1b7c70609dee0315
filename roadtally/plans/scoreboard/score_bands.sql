-- The ten-point band of each stored final score.
SELECT vehicle_id, analysis_date, least(floor(final_score / 10) * 10, 90)::BIGINT AS band
FROM vehicle_score_daily
WHERE final_score BETWEEN 0 AND 100
