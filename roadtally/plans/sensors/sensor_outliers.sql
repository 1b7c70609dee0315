WITH centred AS (
    SELECT vehicle_id, sensor, value, median(value) OVER (PARTITION BY vehicle_id, sensor) AS middle
    FROM periodic_data UNPIVOT (value FOR sensor IN (COLUMNS('_(temp|voltage|output)$')))
    WHERE vehicle_id IS NOT NULL AND isfinite(value)
), scaled AS (
    SELECT *, median(abs(value - middle)) OVER (PARTITION BY vehicle_id, sensor) AS mad FROM centred
)
SELECT vehicle_id, sensor, count(*) AS readings, middle AS median_value, mad,
    count(*) FILTER (value < middle - 6 * mad) AS low_outliers,
    count(*) FILTER (value > middle + 6 * mad) AS high_outliers,
    avg(value) AS mean_all, avg(value) FILTER (abs(value - middle) <= 6 * mad) AS mean_clean
FROM scaled
GROUP BY ALL
