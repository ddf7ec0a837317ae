-- uses: dated_activities
SELECT athlete_id, calendar_date,
       mean(avg_temp_c) AS garmin_avg_temp_c,
       min(min_temp_c) AS garmin_min_temp_c,
       max(max_temp_c) AS garmin_max_temp_c,
       count(activity_id) AS outdoor_activity_count
FROM dated_activities
WHERE activity_type IN ('Ride', 'Run', 'TrailRun')
GROUP BY ALL
