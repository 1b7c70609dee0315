FROM ({{monthly_habit_backfill}}) WHERE vehicle_id IS NOT NULL
