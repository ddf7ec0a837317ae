-- uses: activity_diary, fitness_fatigue_form
SELECT activity_id, athlete_id, activity_date, activity_type, trainer, moving_time_min, distance_km,
       elevation_gain_m, avg_speed_kph, avg_heartrate, avg_watts, weighted_avg_watts,
       efficiency_factor, decoupling, training_load, tsb, ctl, atl
FROM activity_diary JOIN fitness_fatigue_form USING (athlete_id)
WHERE activity_date = calendar_date
