-- uses: goal_statuses
SELECT period, period_start, metric, count(*) AS athlete_count,
       count(*) FILTER (status = 'below_target') AS below_count,
       count(*) FILTER (status = 'within_target') AS within_count,
       count(*) FILTER (status = 'above_target') AS above_count,
       (within_count + above_count) / athlete_count AS reached_rate
FROM goal_statuses
GROUP BY period, period_start, metric
