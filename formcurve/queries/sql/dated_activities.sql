SELECT *, start_date_local::DATE AS calendar_date
FROM activities_raw
WHERE athlete_id IS NOT NULL AND start_date_local IS NOT NULL
