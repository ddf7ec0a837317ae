SELECT athlete_id, log_date, weight_kg, body_fat_pct, muscle_mass_kg, logged_at
FROM (
    SELECT *, 1 AS layout FROM body_log_v1
    UNION ALL BY NAME SELECT *, muscle_mass_pct AS muscle_mass_kg, 2 AS layout FROM body_log_v2
    UNION ALL BY NAME SELECT *, 3 AS layout FROM body_log_raw
)
QUALIFY row_number()
    OVER (PARTITION BY athlete_id, log_date ORDER BY logged_at DESC, layout DESC) = 1
