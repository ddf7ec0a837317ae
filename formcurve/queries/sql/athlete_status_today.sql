-- uses: daily_training_mart
SELECT athlete_id, ctl, atl, tsb,
       lag(ctl, 7) OVER history AS ctl_week_ago,
       max(ctl) OVER history AS peak_ctl,
       first_value(if(ctl IS NULL, NULL, calendar_date))
           OVER (PARTITION BY athlete_id ORDER BY ctl DESC, calendar_date) AS peak_date,
       max(if(is_active_day, calendar_date, NULL)) OVER history AS last_active_date,
       (calendar_date - last_active_date)::INT AS days_since_active,
       weight_kg, body_fat_pct, muscle_mass_kg
FROM daily_training_mart
WINDOW history AS (PARTITION BY athlete_id ORDER BY calendar_date)
QUALIFY calendar_date = $as_of
