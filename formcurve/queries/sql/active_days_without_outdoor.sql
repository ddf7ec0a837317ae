-- uses: daily_load, daily_outdoor_temperature
SELECT athlete_id, calendar_date, activity_count
FROM daily_load ANTI JOIN daily_outdoor_temperature USING (athlete_id, calendar_date)
