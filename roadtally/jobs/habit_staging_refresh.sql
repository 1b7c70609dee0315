FROM driving_habit_monthly WHERE analysis_month NOT IN (DATE '2023-12-01', DATE '2024-01-01')
UNION ALL BY NAME
FROM ({{monthly_habit_backfill}}) WHERE analysis_month IN (DATE '2023-12-01', DATE '2024-01-01')
