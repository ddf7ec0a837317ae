-- uses: daily_load
SELECT athlete_id, calendar_date AS seed_date, provider_ctl AS seed_ctl, provider_atl AS seed_atl
FROM daily_load
QUALIFY row_number() OVER (PARTITION BY athlete_id ORDER BY calendar_date) = 1
