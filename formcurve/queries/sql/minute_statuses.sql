-- uses: goal_statuses
SELECT athlete_id, period, period_start, target_min AS exercise_minutes_target_min,
       target_max AS exercise_minutes_target_max, status AS exercise_minutes_target_status
FROM goal_statuses
WHERE metric = 'exercise_minutes'
