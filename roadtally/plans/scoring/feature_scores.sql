-- The seven scores of each row of `features`. `printf` rounds a double's exact binary value.
WITH components AS (
    SELECT vehicle_id, analysis_date, component,
        printf('%.2f', list_reduce(list(points * weight ORDER BY place), lambda a, b: a + b)
            / any_value(rule_weight))::DOUBLE AS score
    FROM ({{metric_points}})
    GROUP BY ALL
)
SELECT vehicle_id, analysis_date,
    round_even((engine_powertrain_score * 0.25 + transmission_drivetrain_score * 0.15
        + brake_suspension_score * 0.15 + adas_safety_score * 0.15
        + electrical_battery_score * 0.10 + other_score * 0.20) * 100, 0) / 100 AS final_score,
    * EXCLUDE (vehicle_id, analysis_date)
FROM components PIVOT (any_value(score) FOR component IN (
    'engine_powertrain_score', 'transmission_drivetrain_score', 'brake_suspension_score',
    'adas_safety_score', 'electrical_battery_score', 'other_score'
))
