-- The fifteen metrics of each vehicle-day in the engine feed, null where nothing was measured.
WITH counters AS (
    SELECT vehicle_id, (timestamp + INTERVAL 9 HOUR)::DATE AS analysis_date,
        max(dct_count) - min(dct_count) AS dtc_count,
        max(transmission_gear_change_count) - min(transmission_gear_change_count)
            AS gear_change_count,
        max(COLUMNS('^(abs|suspension|adas|aeb)_.*'))
            - min(COLUMNS('^(abs|suspension|adas|aeb)_.*')) AS "\0",
        count(*) FILTER (engine_status_ignition = 'ON') AS engine_start_count
    FROM engine_status
    WHERE timestamp IS NOT NULL
    GROUP BY 1, 2
), driving AS (
    SELECT vehicle_id, (timestamp + INTERVAL 9 HOUR)::DATE AS analysis_date,
        trunc(avg(engine_rpm))::BIGINT AS engine_rpm_avg, avg(brake_pressure) AS brake_pressure
    FROM ({{driving_readings}})
    GROUP BY 1, 2
), sensors AS (
    SELECT vehicle_id, (timestamp + INTERVAL 9 HOUR)::DATE AS analysis_date,
        avg(COLUMNS('.*_(temp|voltage|output|ambient)$')) AS "\0_avg"
    FROM periodic_data
    GROUP BY 1, 2
), accelerations AS (
    SELECT vehicle_id, (timestamp + INTERVAL 9 HOUR)::DATE AS analysis_date,
        count(*) AS suddenacc_count
    FROM sudden_acceleration
    GROUP BY 1, 2
)
SELECT *
FROM counters
LEFT JOIN driving USING (vehicle_id, analysis_date)
LEFT JOIN sensors USING (vehicle_id, analysis_date)
LEFT JOIN accelerations USING (vehicle_id, analysis_date)
