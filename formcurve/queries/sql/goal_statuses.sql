-- uses: daily_activity_totals, load_target_bands
WITH periods AS (
    SELECT athlete_id, period, date_trunc(period, calendar_date)::DATE AS period_start,
           sum(total_calories) AS calories, sum(total_moving_time_min) AS minutes
    FROM (SELECT *, unnest(['day', 'week', 'month']) AS period FROM daily_activity_totals)
    GROUP BY ALL
), efforts AS (
    SELECT *, 'exercise_calories' AS metric, calories AS effort FROM periods
    UNION ALL
    SELECT *, 'exercise_minutes', if(period = 'day', minutes, round(minutes / 6 + 1e-8) * 6)
    FROM periods
)
SELECT athlete_id, period, period_start, metric, target_min, target_max,
       if(effort < target_min, 'below', if(effort > target_max, 'above', 'within')) || '_target'
           AS status
FROM efforts LEFT JOIN load_target_bands USING (metric, period)
