-- Each scored metric: its component, level, penalty per unit, weight and value when unreadable.
SELECT place, component, metric, both_sides, level::DOUBLE AS level, penalty::DOUBLE AS penalty,
    weight::DOUBLE AS weight, unreadable::DOUBLE AS unreadable,
    (sum(weight) OVER (PARTITION BY component))::DOUBLE AS rule_weight
FROM (VALUES
    (1, 'engine_powertrain_score', 'engine_rpm_avg', false, 3000, 0.05, 0.3, 0),
    (2, 'engine_powertrain_score', 'engine_coolant_temp_avg', true, 85, 2, 0.5, 85),
    (3, 'engine_powertrain_score', 'dtc_count', false, 0, 25, 0.2, 0),
    (1, 'transmission_drivetrain_score', 'transmission_oil_temp_avg', true, 85, 2, 0.6, 85),
    (2, 'transmission_drivetrain_score', 'gear_change_count', false, 150, 0.2, 0.4, 0),
    (1, 'brake_suspension_score', 'abs_activation_count', false, 5, 5, 1, 0),
    (2, 'brake_suspension_score', 'suspension_shock_count', false, 50, 0.4, 1, 0),
    (3, 'brake_suspension_score', 'brake_pressure', true, 30, 2, 1, 30),
    (1, 'adas_safety_score', 'adas_sensor_fault_count', false, 1, 10, 1, 0),
    (2, 'adas_safety_score', 'aeb_activation_count', false, 1, 10, 1, 0),
    (1, 'electrical_battery_score', 'battery_voltage_avg', true, 13.5, 10, 0.8, 13.5),
    (2, 'electrical_battery_score', 'engine_start_count', false, 5, 10, 0.2, 0),
    (1, 'other_score', 'suddenacc_count', false, 3, 5, 0.7, 0),
    (2, 'other_score', 'temperature_ambient_avg', true, 20, 1, 0.3, 20)
) AS rules(place, component, metric, both_sides, level, penalty, weight, unreadable)
