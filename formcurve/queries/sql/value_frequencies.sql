-- uses: tracked_days, cycling_day_venue
SELECT column_name, value, count(*) AS frequency,
       (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value))::INT
           AS frequency_rank
FROM (
    SELECT 'activity_type' AS column_name, activity_type AS value FROM activities_raw
    UNION ALL SELECT 'source', source FROM activities_raw
    UNION ALL SELECT 'is_active_day', is_active_day::TEXT FROM tracked_days
    UNION ALL SELECT 'went_outside', went_outside::TEXT FROM cycling_day_venue
)
WHERE value IS NOT NULL
GROUP BY column_name, value
