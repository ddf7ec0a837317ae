SELECT activity_id, athlete_id, name AS activity_name, activity_type, trainer, start_date_local,
       moving_time_secs / 60 AS moving_time_min, elapsed_time_secs / 60 AS elapsed_time_min,
       distance_m / 1000 AS distance_km, elevation_gain_m,
       nullif(avg_speed_mps, 0) * 3.6 AS avg_speed_kph, nullif(avg_cadence, 0) AS avg_cadence,
       avg_heartrate, max_heartrate, avg_watts, nullif(weighted_avg_watts, 0) AS weighted_avg_watts,
       ftp_at_activity, intensity, efficiency_factor, decoupling, trimp,
       nullif(training_load, 0) AS training_load, ctl AS ctl_intervals, atl AS atl_intervals,
       nullif(calories, 0) AS calories, avg_temp_c, min_temp_c, max_temp_c,
       source, start_date_utc, pulled_at
FROM activities_raw
