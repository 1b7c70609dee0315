WITH complete_days AS (
    SELECT *, score = min(score) OVER vehicle_day AS weakest, {{component_weight}} AS weight
    FROM ({{stored_component_scores}})
    WHERE isfinite(score)
    WINDOW vehicle_day AS (PARTITION BY vehicle_id, analysis_date)
    QUALIFY count(*) OVER vehicle_day = 6
)
SELECT vehicle_id, date_trunc('month', analysis_date)::DATE AS analysis_month, component,
    count(*) AS scored_days, avg(weight * (100 - score)) AS mean_points_lost,
    count(*) FILTER (weakest) AS weakest_days
FROM complete_days
GROUP BY ALL
