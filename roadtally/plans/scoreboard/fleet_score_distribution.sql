SELECT analysis_date, score_name, count(*) AS vehicles, avg(score) AS mean_score,
    quantile_cont(score, 0.1) AS p10, median(score) AS p50, quantile_cont(score, 0.9) AS p90
FROM vehicle_score_daily UNPIVOT (score FOR score_name IN (COLUMNS('_score$')))
WHERE isfinite(score)
GROUP BY ALL
