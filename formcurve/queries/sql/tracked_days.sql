-- uses: date_spine, daily_load
SELECT athlete_id, calendar_date,
       coalesce(daily_training_load, 0) AS daily_training_load,
       activity_count IS NOT NULL AS is_active_day
FROM date_spine LEFT JOIN daily_load USING (athlete_id, calendar_date)
