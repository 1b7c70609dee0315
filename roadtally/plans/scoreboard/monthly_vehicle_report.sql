WITH scores AS (
    SELECT vehicle_id, date_trunc('month', analysis_date)::DATE AS analysis_month,
        count(*) FILTER (isfinite(final_score)) AS scored_days,
        avg(final_score) FILTER (isfinite(final_score)) AS mean_score,
        last(final_score ORDER BY analysis_date) FILTER (isfinite(final_score)) AS last_score
    FROM vehicle_score_daily
    GROUP BY ALL
), incidents AS (
    SELECT vehicle_id, date_trunc('month', local_date)::DATE AS analysis_month,
        count(*) FILTER (source = 'collision') AS collisions,
        count(*) FILTER (source = 'warning_light') AS warnings
    FROM ({{telemetry_rows}})
    WHERE source IN ('collision', 'warning_light')
        AND vehicle_id IS NOT NULL AND timestamp IS NOT NULL
    GROUP BY ALL
)
SELECT * REPLACE (
    ifnull(scored_days, 0) AS scored_days,
    ifnull(collisions, 0) AS collisions,
    ifnull(warnings, 0) AS warnings
)
FROM scores
FULL JOIN driving_habit_monthly USING (vehicle_id, analysis_month)
FULL JOIN incidents USING (vehicle_id, analysis_month)
