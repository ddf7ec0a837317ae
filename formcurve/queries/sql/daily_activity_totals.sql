-- uses: date_spine, dated_activities
SELECT athlete_id, calendar_date,
       count(activity_id) AS activity_count,
       count(activity_id) > 0 AS is_active_day,
       coalesce(sum(calories), 0) AS total_calories,
       if(count(activity_id) = 0, 0, sum(distance_m) / 1000) AS total_distance_km,
       coalesce(sum(moving_time_secs), 0) / 60 AS total_moving_time_min,
       sum(avg_heartrate * moving_time_secs)
           / nullif(sum(if(avg_heartrate IS NULL, 0, moving_time_secs)), 0)
           AS avg_heartrate_weighted
FROM date_spine LEFT JOIN dated_activities USING (athlete_id, calendar_date)
GROUP BY athlete_id, calendar_date
