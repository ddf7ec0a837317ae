-- uses: daily_training_mart
SELECT athlete_id, make_date(year(calendar_date), 1, 1) AS year_start,
       count(calendar_date) AS days_tracked,
       min(calendar_date) AS first_tracked_date,
       max(calendar_date) AS last_tracked_date,
       count_if(is_active_day)::BIGINT AS active_days,
       round(mean(is_active_day::INT) + 1e-9, 3) AS active_day_rate,
       round(fsum(total_distance_km) + 1e-9, 1) AS total_distance_km,
       fsum(total_calories) AS total_calories,
       round(fsum(total_moving_time_min) / 60 + 1e-9, 1) AS total_moving_time_hours,
       round(mean(ctl) + 1e-9, 1) AS avg_ctl,
       round(max(ctl) + 1e-9, 1) AS peak_ctl,
       arg_min(weight_kg, calendar_date) AS start_weight_kg,
       arg_max(weight_kg, calendar_date) AS end_weight_kg,
       arg_min(body_fat_pct, calendar_date) AS start_body_fat_pct,
       arg_max(body_fat_pct, calendar_date) AS end_body_fat_pct,
       arg_min(muscle_mass_kg, calendar_date) AS start_muscle_mass_kg,
       arg_max(muscle_mass_kg, calendar_date) AS end_muscle_mass_kg
FROM daily_training_mart
GROUP BY 1, 2
