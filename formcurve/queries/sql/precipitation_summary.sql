-- uses: tracked_weather
SELECT athlete_id, count(rain) AS n, mean(rain) AS mean_mm, stddev_samp(rain) AS stddev_mm,
       min(rain) AS min_mm, quantile_cont(rain, 0.25) AS p25_mm, quantile_cont(rain, 0.5) AS p50_mm,
       quantile_cont(rain, 0.75) AS p75_mm, max(rain) AS max_mm
FROM (SELECT athlete_id, precipitation_mm AS rain FROM tracked_weather)
GROUP BY ALL
