-- uses: goal_statuses
SELECT athlete_id, period, period_start, target_min AS exercise_calorie_target_min,
       target_max AS exercise_calorie_target_max, status AS exercise_calorie_target_status
FROM goal_statuses
WHERE metric = 'exercise_calories'
