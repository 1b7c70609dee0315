-- One row per stored vehicle-day and component that is not null.
SELECT vehicle_id, analysis_date, component, score
FROM vehicle_score_daily UNPIVOT (score FOR component IN (COLUMNS('_score$')))
WHERE component != 'final_score'
