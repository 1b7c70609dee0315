SELECT vehicle_id, analysis_date,
    ifnull(engine_rpm_avg, 0) AS engine_rpm_avg,
    ifnull(COLUMNS('.*_temp_avg$'), 0) AS "\0",
    ifnull(battery_voltage_avg, 13.5) AS battery_voltage_avg,
    ifnull(alternator_output_avg, 0) AS alternator_output_avg,
    ifnull(temperature_ambient_avg, 20) AS temperature_ambient_avg,
    ifnull(COLUMNS('.*_count$'), 0) AS "\0",
    ifnull(brake_pressure, 30) AS brake_pressure
FROM ({{measured_features}})
