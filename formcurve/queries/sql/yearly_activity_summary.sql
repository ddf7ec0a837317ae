-- uses: dated_activities
SELECT athlete_id, make_date(year(calendar_date), 1, 1) AS year_start,
       count(activity_id) AS total_activities,
       count(DISTINCT activity_type) AS distinct_activity_types,
       round(fsum(elevation_gain_m) + 1e-9) AS total_elevation_gain_m,
       round(max(moving_time_secs) / 3600 + 1e-9, 2) AS longest_activity_hours,
       round(max(distance_m) / 1000 + 1e-9, 1) AS longest_distance_km,
       round(fsum(training_load) FILTER (training_load <> 0) + 1e-9) AS total_training_load
FROM dated_activities
GROUP BY ALL
