-- uses: daily_training_mart, calorie_statuses, minute_statuses
WITH totals AS (
    SELECT athlete_id, period, date_trunc(period, calendar_date)::DATE AS period_start,
           count(*) AS tracked_days,
           count_if(is_active_day)::BIGINT AS active_days,
           round(mean(is_active_day::INT) + 1e-9, 3) AS active_day_rate,
           fsum(total_distance_km) AS total_distance_km,
           count_if(is_active_day AND total_distance_km IS NULL)::BIGINT
               AS active_days_missing_distance,
           fsum(total_calories) AS total_calories,
           round(fsum(total_moving_time_min) / 60 + 1e-9, 1) AS total_moving_time_hours,
           fsum(avg_heartrate_weighted * total_moving_time_min)
               / nullif(fsum(if(avg_heartrate_weighted IS NULL, 0, total_moving_time_min)), 0)
               AS avg_heartrate_weighted,
           round(mean(ctl) + sign(mean(ctl)) * 1e-9, 2) AS avg_ctl,
           round(mean(atl) + sign(mean(atl)) * 1e-9, 2) AS avg_atl,
           round(mean(tsb) + sign(mean(tsb)) * 1e-9, 2) AS avg_tsb,
           round(mean(weight_kg) + 1e-9, 1) AS avg_weight_kg,
           round(mean(body_fat_pct) + 1e-9, 1) AS avg_body_fat_pct,
           round(mean(muscle_mass_kg) + 1e-9, 1) AS avg_muscle_mass_kg,
           round(mean(location_temp_max_c) + sign(mean(location_temp_max_c)) * 1e-9, 1)
               AS avg_location_temp_max_c,
           round(mean(location_temp_min_c) + sign(mean(location_temp_min_c)) * 1e-9, 1)
               AS avg_location_temp_min_c,
           round(fsum(precipitation_mm) + 1e-9, 1) AS total_precipitation_mm
    FROM (SELECT *, unnest(['week', 'month']) AS period FROM daily_training_mart)
    GROUP BY 1, 2, 3
)
SELECT *
FROM totals
JOIN calorie_statuses USING (athlete_id, period, period_start)
JOIN minute_statuses USING (athlete_id, period, period_start)
