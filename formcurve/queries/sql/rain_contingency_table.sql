-- uses: tracked_weather
SELECT athlete_id, rain_day,
       count_if(is_active_day)::BIGINT AS active_days,
       count_if(NOT is_active_day)::BIGINT AS inactive_days,
       mean(is_active_day::INT) AS active_rate,
       count(*) * overall AS expected_active,
       count(*) * (1 - overall) AS expected_inactive
FROM (
    SELECT *, mean(is_active_day::INT) OVER (PARTITION BY athlete_id) AS overall
    FROM tracked_weather
)
GROUP BY athlete_id, rain_day, overall
