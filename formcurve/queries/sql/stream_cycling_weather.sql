-- uses: dated_activities
SELECT activity_id, athlete_id, calendar_date AS activity_date,
       activity_type = 'Ride' AS went_outside, location_id,
       temp_max_c, temp_min_c, precipitation_mm, wind_speed_max_kmh
FROM dated_activities
LEFT JOIN athletes USING (athlete_id)
LEFT JOIN (SELECT *, weather_date AS calendar_date FROM weather_raw)
    USING (location_id, calendar_date)
WHERE activity_type IN ('Ride', 'VirtualRide')
