WITH bands AS ({{score_bands}}),
moves AS (
    SELECT date_trunc('month', today.analysis_date)::DATE AS analysis_month,
        eve.band AS from_band, today.band AS to_band, count(*) AS transitions
    FROM bands AS today
    JOIN bands AS eve
        ON eve.vehicle_id = today.vehicle_id AND eve.analysis_date = today.analysis_date - 1
    GROUP BY ALL
)
SELECT *, transitions / sum(transitions) OVER (PARTITION BY analysis_month, from_band) AS share
FROM moves
