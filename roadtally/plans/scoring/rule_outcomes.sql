-- What each scoring rule made of each vehicle-day.
WITH features AS ({{daily_features}}),
measurements AS (
    SELECT vehicle_id, analysis_date, metric, measured
    FROM ({{measured_features}})
        UNPIVOT (measured FOR metric IN (COLUMNS(* EXCLUDE (vehicle_id, analysis_date))))
    WHERE NOT isnan(measured)
)
SELECT vehicle_id, analysis_date, component, metric, scored_value, measured IS NULL AS defaulted,
    points AS rule_points,
    (100 - points) * weight / rule_weight * {{component_weight}} AS points_lost
FROM ({{metric_points}})
LEFT JOIN measurements USING (vehicle_id, analysis_date, metric)
WHERE vehicle_id IS NOT NULL
