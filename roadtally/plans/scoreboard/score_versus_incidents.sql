WITH last_bands AS (
    SELECT vehicle_id, arg_max(band, analysis_date) AS score_band
    FROM ({{score_bands}})
    WHERE analysis_date < DATE '2024-01-15'
    GROUP BY ALL
), incidents AS (
    FROM ({{telemetry_rows}})
    WHERE source IN ('collision', 'warning_light')
        AND local_date BETWEEN DATE '2024-01-15' AND DATE '2024-02-13'
)
SELECT score_band, count(DISTINCT vehicle_id) AS vehicles,
    count(*) FILTER (source = 'collision') AS collisions,
    count(*) FILTER (source = 'warning_light') AS warnings,
    count(DISTINCT vehicle_id) FILTER (source = 'collision') AS vehicles_with_collision,
    count(DISTINCT vehicle_id) FILTER (source = 'warning_light') AS vehicles_with_warning,
    vehicles_with_collision / vehicles AS collision_share
FROM last_bands
LEFT JOIN incidents USING (vehicle_id)
GROUP BY score_band
