WITH usual AS ({{daily_score_backfill}}),
realtime_data AS (FROM realtime_data WHERE {{has_plausible_time}}),
periodic_data AS (FROM periodic_data WHERE {{has_plausible_time}}),
engine_status AS (FROM engine_status WHERE {{has_plausible_time}}),
sudden_acceleration AS (FROM sudden_acceleration WHERE {{has_plausible_time}}),
counter_steps AS (
    SELECT vehicle_id, (timestamp + INTERVAL 9 HOUR)::DATE AS analysis_date, counter,
        max(reading)::HUGEINT AS value,
        lag(value) OVER (PARTITION BY vehicle_id, analysis_date, counter ORDER BY timestamp) AS last
    FROM engine_status UNPIVOT (reading FOR counter IN (COLUMNS('_count$')))
    WHERE vehicle_id IS NOT NULL
    GROUP BY vehicle_id, timestamp, counter
), counter_gains AS (
    SELECT vehicle_id, analysis_date, counter,
        ifnull(sum(value - last) FILTER (value - last BETWEEN 0 AND 1000), 0) AS rises,
        sum(value) FILTER (value BETWEEN 0 AND 1000 AND 2 * value < last) AS restarts,
        ifnull(rises + restarts, least(rises, max(value) - min(value))) AS increase
    FROM counter_steps
    GROUP BY vehicle_id, analysis_date, counter
), counts AS (
    SELECT vehicle_id, analysis_date,
        sum(if(counter = 'dct_count', increase, 0)) AS dtc_count,
        sum(if(counter LIKE 'transmission%', increase, 0)) AS gear_change_count,
        sum(if(counter LIKE 'abs%', increase, 0)) AS abs_activation_count,
        sum(if(counter LIKE 'suspension%', increase, 0)) AS suspension_shock_count,
        sum(if(counter LIKE 'adas%', increase, 0)) AS adas_sensor_fault_count,
        sum(if(counter LIKE 'aeb%', increase, 0)) AS aeb_activation_count
    FROM counter_gains
    GROUP BY ALL
), readings AS (
    SELECT vehicle_id, timestamp FROM engine_status
    UNION ALL BY NAME
    SELECT vehicle_id, start_time AS timestamp, 1 AS trip FROM ({{ignition_trips}})
    UNION ALL BY NAME
    SELECT DISTINCT vehicle_id, timestamp, 1 AS acceleration FROM sudden_acceleration
    UNION ALL BY NAME
    SELECT DISTINCT * FROM ({{plausible_sensors}})
    UNION ALL BY NAME
    SELECT DISTINCT vehicle_id, timestamp, vehicle_speed,
        if(engine_rpm BETWEEN 0 AND 12000, engine_rpm, NULL) AS rpm,
        if(isfinite(brake_pressure) AND brake_pressure BETWEEN 0 AND 250, brake_pressure, NULL)
            AS brake
    FROM ({{driving_readings}})
    WHERE vehicle_speed <= 254
), means AS (
    SELECT vehicle_id, (timestamp + INTERVAL 9 HOUR)::DATE AS analysis_date,
        ifnull(trunc(avg(rpm)), 0)::BIGINT AS engine_rpm_avg,
        ifnull(avg(engine_coolant_temp), 0) AS engine_coolant_temp_avg,
        ifnull(avg(transmission_oil_temp), 0) AS transmission_oil_temp_avg,
        ifnull(avg(battery_voltage), 13.5) AS battery_voltage_avg,
        ifnull(avg(alternator_output), 0) AS alternator_output_avg,
        ifnull(avg(temperature_ambient), 20) AS temperature_ambient_avg,
        ifnull(avg(brake), 30) AS brake_pressure,
        count(trip) AS engine_start_count, count(acceleration) AS suddenacc_count
    FROM readings
    GROUP BY ALL
), features AS (
    SELECT vehicle_id, analysis_date, COLUMNS('_avg$'), COLUMNS('_count$')::BIGINT, brake_pressure
    FROM counts JOIN means USING (vehicle_id, analysis_date)
)
SELECT features.* EXCLUDE (brake_pressure), scores.* EXCLUDE (vehicle_id, analysis_date),
    usual.final_score AS usual_final_score
FROM features
JOIN ({{feature_scores}}) AS scores USING (vehicle_id, analysis_date)
JOIN usual USING (vehicle_id, analysis_date)
