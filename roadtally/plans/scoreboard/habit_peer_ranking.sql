WITH habits AS (
    FROM driving_habit_monthly
        UNPIVOT (habit_value FOR habit IN (COLUMNS(* EXCLUDE (vehicle_id, analysis_month))))
    WHERE isfinite(habit_value)
)
SELECT now.vehicle_id, now.analysis_month, now.habit, now.habit_value,
    count(*) OVER fleet AS peers,
    (rank() OVER (fleet ORDER BY now.habit_value) - 1) / peers AS share_below,
    earlier.habit_value AS previous_value
FROM habits AS now
LEFT JOIN habits AS earlier ON earlier.vehicle_id = now.vehicle_id AND earlier.habit = now.habit
    AND earlier.analysis_month = now.analysis_month - INTERVAL 1 MONTH
WINDOW fleet AS (PARTITION BY now.analysis_month, now.habit)
