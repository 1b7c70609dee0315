FROM ({{daily_score_backfill}}) WHERE vehicle_id IS NOT NULL
