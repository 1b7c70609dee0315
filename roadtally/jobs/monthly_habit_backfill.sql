WITH trips AS (
    SELECT vehicle_id, date_trunc('month', local_date)::DATE AS analysis_month,
        count(*) AS trips, sum(trip_seconds) // count(*) AS mean_seconds
    FROM ({{day_trips}})
    GROUP BY ALL
), counters AS (
    SELECT vehicle_id, date_trunc('month', timestamp + INTERVAL 9 HOUR)::DATE AS analysis_month,
        max(line_departure_warning_cont) - min(line_departure_warning_cont) AS departures,
        max(total_distance) - min(total_distance) AS distance,
        count(*) FILTER (hour(timestamp + INTERVAL 9 HOUR) NOT BETWEEN 6 AND 19) * 1000 / count(*)
            AS night_per_mille
    FROM engine_status
    WHERE engine_status_ignition = 'ON' AND timestamp IS NOT NULL
    GROUP BY ALL
), accelerations AS (
    SELECT vehicle_id, date_trunc('month', timestamp + INTERVAL 9 HOUR)::DATE AS analysis_month,
        count(*) AS events
    FROM sudden_acceleration
    GROUP BY ALL
), speeds AS (
    SELECT vehicle_id, date_trunc('month', timestamp + INTERVAL 9 HOUR)::DATE AS analysis_month,
        sum(vehicle_speed) * 100 / count(*) AS hundredths
    FROM ({{moving_readings}})
    GROUP BY ALL
)
SELECT vehicle_id, analysis_month,
    ifnull(events, 0) AS acceleration_events,
    ifnull(departures, 0) AS lane_departure_events,
    round_even(night_per_mille, 0) / 1000 AS night_drive_ratio,
    ifnull(round(mean_seconds / 6) / 10, 0) AS avg_drive_duration_minutes,
    ifnull(round_even(hundredths, 0) / 100, 0) AS avg_speed,
    ifnull(distance // trips, 0)::DOUBLE AS avg_distance
FROM counters
LEFT JOIN trips USING (vehicle_id, analysis_month)
LEFT JOIN accelerations USING (vehicle_id, analysis_month)
LEFT JOIN speeds USING (vehicle_id, analysis_month)
