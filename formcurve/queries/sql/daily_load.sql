-- uses: dated_activities
SELECT athlete_id, calendar_date,
       coalesce(sum(training_load), 0) AS daily_training_load,
       count(*) AS activity_count,
       true AS is_active_day,
       last(ctl ORDER BY start_date_local, activity_id) AS provider_ctl,
       last(atl ORDER BY start_date_local, activity_id) AS provider_atl
FROM dated_activities
WHERE calendar_date <= $as_of
GROUP BY athlete_id, calendar_date
