-- uses: clean_activities
SELECT activity_id, athlete_id, activity_name, activity_type, trainer, start_date_local,
       start_date_local::DATE AS activity_date,
       rpad(dayname(start_date_local), 9, ' ') AS day_of_week,
       * EXCLUDE (activity_id, athlete_id, activity_name, activity_type, trainer, start_date_local,
                  source, start_date_utc, pulled_at)
FROM clean_activities
