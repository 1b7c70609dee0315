-- The weight of `component` in the final score.
CASE component
    WHEN 'engine_powertrain_score' THEN 0.25
    WHEN 'electrical_battery_score' THEN 0.10
    WHEN 'other_score' THEN 0.20
    ELSE 0.15
END
