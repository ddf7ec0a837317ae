-- uses: activity_diary
SELECT selection, activity_id, athlete_id, activity_date, activity_name, activity_type, trainer,
       distance_km, moving_time_min, avg_watts, weighted_avg_watts, efficiency_factor, intensity,
       training_load
FROM (
    SELECT 'on_date' AS selection, * FROM activity_diary WHERE activity_date = DATE '2026-03-03'
    UNION ALL
    SELECT 'cycling', * FROM activity_diary WHERE activity_type IN ('Ride', 'VirtualRide')
    UNION ALL
    SELECT 'date_range', * FROM activity_diary
    WHERE activity_date BETWEEN DATE '2026-01-01' AND DATE '2026-02-28'
    UNION ALL
    SELECT 'with_power', * FROM activity_diary WHERE weighted_avg_watts IS NOT NULL
)
