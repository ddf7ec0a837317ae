-- uses: body_readings_filled
SELECT athlete_id, date_trunc('month', calendar_date)::DATE AS "month",
       arg_min(weight_kg, calendar_date) AS start_weight_kg,
       arg_max(weight_kg, calendar_date) AS end_weight_kg,
       arg_min(body_fat_pct, calendar_date) AS start_body_fat_pct,
       arg_max(body_fat_pct, calendar_date) AS end_body_fat_pct,
       arg_min(muscle_mass_kg, calendar_date) AS start_muscle_mass_kg,
       arg_max(muscle_mass_kg, calendar_date) AS end_muscle_mass_kg
FROM body_readings_filled
GROUP BY ALL
