-- uses: fitness_fatigue_form, daily_activity_totals, athlete_weather, daily_outdoor_temperature
-- uses: calorie_statuses, body_readings_filled, minute_statuses
SELECT * EXCLUDE (period, period_start)
FROM (SELECT *, 'day' AS period, calendar_date AS period_start FROM fitness_fatigue_form)
JOIN daily_activity_totals USING (athlete_id, calendar_date)
LEFT JOIN athlete_weather USING (athlete_id, calendar_date)
LEFT JOIN daily_outdoor_temperature USING (athlete_id, calendar_date)
JOIN calorie_statuses USING (athlete_id, period, period_start)
JOIN body_readings_filled USING (athlete_id, calendar_date)
JOIN minute_statuses USING (athlete_id, period, period_start)
