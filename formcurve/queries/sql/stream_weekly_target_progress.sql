-- uses: daily_load, weekly_training_mart
SELECT athlete_id, week_start, activity_count, total_calories, total_moving_time_hours,
       exercise_calorie_target_status, exercise_minutes_target_status
FROM (
    SELECT athlete_id, date_trunc('week', calendar_date)::DATE AS week_start,
           sum(activity_count)::BIGINT AS activity_count
    FROM daily_load
    GROUP BY ALL
)
JOIN weekly_training_mart USING (athlete_id, week_start)
