SELECT source, folder_date, count(*) AS row_count,
    count(*) FILTER (lag = 0) AS on_time_rows,
    count(*) FILTER (lag > 0) AS late_rows,
    count(*) FILTER (lag < 0) AS early_rows,
    count(*) FILTER (lag IS NULL) AS undated_rows,
    quantile_disc(lag, 0.5) FILTER (lag > 0) AS median_late_days,
    max(lag) FILTER (lag > 0) AS max_late_days
FROM (SELECT *, folder_date - local_date AS lag FROM ({{telemetry_rows}}))
GROUP BY ALL
