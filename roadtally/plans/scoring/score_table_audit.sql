WITH delivered AS (FROM vehicle_score_daily)
FROM ({{score_comparison}})
