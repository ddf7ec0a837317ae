-- uses: weather_request_ranges
WITH needed AS (
    SELECT location_id, start_date + unnest(range(days_needed))::INT AS weather_date
    FROM weather_request_ranges
), checked AS (
    SELECT *, temp_max_c + temp_min_c + precipitation_mm + wind_speed_max_kmh AS all_measures
    FROM needed LEFT JOIN weather_raw USING (location_id, weather_date)
), runs AS (
    SELECT *, count(all_measures) OVER (PARTITION BY location_id ORDER BY weather_date) AS run
    FROM checked
)
SELECT location_id, min(weather_date) AS gap_start, max(weather_date) AS gap_end,
       count(*)::INT AS gap_days, count_if(pulled_at IS NULL)::INT AS absent_days
FROM runs
WHERE all_measures IS NULL
GROUP BY location_id, run
