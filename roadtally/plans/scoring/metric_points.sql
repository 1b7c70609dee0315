-- The points, out of 100, of each scored metric in each row of `features`.
SELECT vehicle_id, analysis_date, rules.*, value,
    if(value IS NULL OR isnan(value), unreadable, value) AS scored_value,
    if(both_sides, abs(scored_value - level), greatest(scored_value - level, 0)) AS excess,
    least(greatest(100 - excess * penalty, 0), 100) AS points
FROM (
    SELECT vehicle_id, analysis_date, COLUMNS('_avg$|_count$|^brake_pressure$')::DOUBLE
    FROM features
) UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE (vehicle_id, analysis_date))))
JOIN ({{scoring_rules}}) AS rules USING (metric)
