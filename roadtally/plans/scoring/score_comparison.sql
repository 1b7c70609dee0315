-- The final scores in `delivered` against those of all the telemetry, per day.
WITH compared AS (
    SELECT analysis_date, abs(delivered.final_score - due.final_score) AS error,
        CASE
            WHEN delivered.analysis_date IS NULL THEN 'missing'
            WHEN due.analysis_date IS NULL THEN 'unsupported'
            WHEN error = 0 THEN 'matching'
            ELSE 'differing'
        END AS finding
    FROM ({{daily_score_backfill}}) AS due
    FULL JOIN delivered USING (vehicle_id, analysis_date)
    WHERE vehicle_id IS NOT NULL
)
SELECT analysis_date,
    count(*) FILTER (finding = 'matching') AS matching,
    count(*) FILTER (finding = 'differing') AS differing,
    count(*) FILTER (finding = 'missing') AS missing,
    count(*) FILTER (finding = 'unsupported') AS unsupported,
    avg(error) FILTER (error > 0 AND isfinite(error)) AS mean_error,
    max(error) FILTER (error > 0 AND isfinite(error)) AS max_error
FROM compared
GROUP BY ALL
