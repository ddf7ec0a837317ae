-- uses: date_spine
SELECT athlete_id, calendar_date,
       last_value(weight_kg IGNORE NULLS) OVER so_far AS weight_kg,
       last_value(body_fat_pct IGNORE NULLS) OVER so_far AS body_fat_pct,
       last_value(muscle_mass_kg IGNORE NULLS) OVER so_far AS muscle_mass_kg
FROM date_spine
LEFT JOIN (SELECT *, log_date AS calendar_date FROM body_log_raw) USING (athlete_id, calendar_date)
WINDOW so_far AS (PARTITION BY athlete_id ORDER BY calendar_date)
