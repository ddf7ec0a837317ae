-- uses: dated_activities
SELECT athlete_id, start_date_local, count(*) AS recording_count,
       min(activity_id) AS first_activity_id, max(activity_id) AS last_activity_id,
       count(DISTINCT source) AS source_count,
       sum(coalesce(training_load, 0)) AS total_load,
       total_load - max(coalesce(training_load, 0)) AS excess_load
FROM dated_activities
GROUP BY athlete_id, start_date_local
HAVING recording_count >= 2
