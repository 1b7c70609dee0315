-- The scored slow sensors of each attributable periodic row, null where they report no real value.
-- NaN goes first: DuckDB may settle a range test from Parquet statistics, which leave NaN out.
SELECT vehicle_id, timestamp,
    if(COLUMNS('.*_temp$') BETWEEN -30 AND 150, COLUMNS('.*_temp$'), NULL) AS "\0",
    if(battery_voltage BETWEEN 5 AND 20, battery_voltage, NULL) AS battery_voltage,
    if(alternator_output BETWEEN 5 AND 20, alternator_output, NULL) AS alternator_output,
    if(temperature_ambient BETWEEN -39 AND 60, temperature_ambient, NULL) AS temperature_ambient
FROM (
    SELECT vehicle_id, timestamp,
        if(isfinite(COLUMNS('.*_(temp|volt|out|amb).*')), COLUMNS('.*_(temp|volt|out|amb).*'), NULL)
            AS "\0"
    FROM periodic_data
)
WHERE vehicle_id IS NOT NULL AND timestamp IS NOT NULL
