-- uses: activity_diary, label_segments
SELECT athlete_id, metric,
       count(value) FILTER (segment = 'pre') AS n_pre,
       count(value) FILTER (segment = 'post') AS n_post,
       mean(value) FILTER (segment = 'pre') AS mean_pre,
       mean(value) FILTER (segment = 'post') AS mean_post,
       100 * (mean_post - mean_pre) / nullif(mean_pre, 0) AS pct_change
FROM (SELECT * FROM activity_diary NATURAL JOIN label_segments)
UNPIVOT INCLUDE NULLS (value FOR metric IN (moving_time_min, intensity, training_load))
WHERE segment IS NOT NULL AND weighted_avg_watts IS NOT NULL
GROUP BY athlete_id, metric
