WITH RECURSIVE kept AS (
    SELECT date_trunc('month', timestamp + INTERVAL 9 HOUR)::DATE AS local_month, sensor, value,
        0 AS trims
    FROM periodic_data UNPIVOT (value FOR sensor IN (COLUMNS('_(temp|voltage|ambient)$')))
    WHERE timestamp IS NOT NULL AND isfinite(value)
    UNION ALL
    SELECT local_month, sensor, value, trims + 1
    FROM kept
    WHERE trims < 10
    WINDOW fleet AS (PARTITION BY local_month, sensor)
    QUALIFY (abs(value - avg(value) OVER fleet) > 3 * stddev_samp(value) OVER fleet) IS NOT TRUE
), figures AS (
    SELECT local_month, sensor, trims, count(*) AS n, avg(value) AS mean, stddev_samp(value) AS sd
    FROM kept
    GROUP BY ALL
)
SELECT local_month, sensor, max(n) AS readings, min(n) AS kept_readings,
    count(DISTINCT n) - 1 AS rounds,
    last(mean ORDER BY trims) AS baseline, last(sd ORDER BY trims) AS spread
FROM figures
GROUP BY ALL
