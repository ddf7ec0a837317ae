-- uses: tracked_days, athlete_weather
SELECT *, coalesce(precipitation_mm > 0, false) AS rain_day
FROM tracked_days LEFT JOIN athlete_weather USING (athlete_id, calendar_date)
