WITH ranked AS (
    SELECT analysis_date, vehicle_id, final_score,
        rank() OVER (PARTITION BY analysis_date ORDER BY final_score) AS score_rank
    FROM vehicle_score_daily
    WHERE NOT isnan(final_score)
), weakest AS (
    SELECT analysis_date, vehicle_id,
        first(component ORDER BY score, component) AS weakest_component, min(score) AS weakest_score
    FROM ({{stored_component_scores}})
    WHERE NOT isnan(score)
    GROUP BY ALL
)
FROM ranked LEFT JOIN weakest USING (analysis_date, vehicle_id)
WHERE score_rank <= 10
