SELECT date_trunc('month', analysis_date)::DATE AS analysis_month, component, metric,
    count(*) AS vehicle_days, count(*) FILTER (defaulted) AS defaulted_days,
    count(*) FILTER (rule_points < 100) AS penalised_days,
    count(*) FILTER (rule_points = 0) AS zero_point_days, avg(points_lost) AS mean_points_lost
FROM ({{rule_outcomes}})
GROUP BY ALL
