WITH features AS ({{daily_features}})
SELECT features.* EXCLUDE (brake_pressure) REPLACE (
        if(isnan(engine_coolant_temp_avg), 85, engine_coolant_temp_avg) AS engine_coolant_temp_avg,
        if(isnan(transmission_oil_temp_avg), 85, transmission_oil_temp_avg)
            AS transmission_oil_temp_avg,
        if(isnan(battery_voltage_avg), 13.5, battery_voltage_avg) AS battery_voltage_avg,
        if(isnan(alternator_output_avg), 0, alternator_output_avg) AS alternator_output_avg,
        if(isnan(temperature_ambient_avg), 20, temperature_ambient_avg) AS temperature_ambient_avg
    ),
    scores.* EXCLUDE (vehicle_id, analysis_date)
FROM features
JOIN ({{feature_scores}}) AS scores
    ON scores.vehicle_id IS NOT DISTINCT FROM features.vehicle_id
    AND scores.analysis_date = features.analysis_date
