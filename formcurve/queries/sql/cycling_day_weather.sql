-- uses: cycling_day_venue, daily_training_mart
SELECT athlete_id, calendar_date, went_outside, daily_training_load, ctl, atl, tsb,
       location_temp_max_c, location_temp_min_c, precipitation_mm, wind_speed_max_kmh
FROM cycling_day_venue LEFT JOIN daily_training_mart USING (athlete_id, calendar_date)
