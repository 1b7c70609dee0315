SELECT vehicle_id, date_trunc('month', timestamp + INTERVAL 9 HOUR)::DATE AS local_month, wheel,
    count(*) AS readings, count(DISTINCT (timestamp + INTERVAL 9 HOUR)::DATE) AS days_seen,
    avg(pressure) AS mean_pressure,
    regr_slope(pressure, epoch(timestamp - TIMESTAMP '2024-01-01') / 86400) AS slope_per_day
FROM periodic_data UNPIVOT (pressure FOR wheel IN (COLUMNS('^tpms_')))
WHERE vehicle_id IS NOT NULL AND timestamp IS NOT NULL AND isfinite(pressure) AND pressure > 0
GROUP BY 1, 2, 3
HAVING days_seen >= 3
