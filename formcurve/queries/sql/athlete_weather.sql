SELECT athlete_id, weather_date AS calendar_date,
       temp_max_c AS location_temp_max_c, temp_min_c AS location_temp_min_c,
       precipitation_mm, wind_speed_max_kmh
FROM athletes JOIN weather_raw USING (location_id)
