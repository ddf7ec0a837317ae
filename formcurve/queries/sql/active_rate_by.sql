-- uses: tracked_weather
SELECT athlete_id, rain_day, isodow(calendar_date) >= 6 AS weekend,
       count(*) AS days, mean(is_active_day::INT) AS active_rate
FROM tracked_weather
GROUP BY ALL
