SELECT *, (epoch(($delivered_through + 1)::TIMESTAMP) - epoch(latest_loaded_at)) / 3600 AS age_hours
FROM (
    SELECT 'activities_raw' AS source_table, count(*) AS row_count,
           max(pulled_at) AS latest_loaded_at
    FROM activities_raw
    UNION ALL SELECT 'weather_raw', count(*), max(pulled_at) FROM weather_raw
    UNION ALL SELECT 'body_log_raw', count(*), to_timestamp(epoch(max(logged_at))) FROM body_log_raw
)
