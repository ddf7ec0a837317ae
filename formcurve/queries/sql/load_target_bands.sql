SELECT metric, period, min(target_min) AS target_min, max(target_max) AS target_max
FROM targets
WHERE length(metric) > 0 AND length(period) > 0
GROUP BY ALL
