-- uses: fitness_fatigue_form, daily_load
SELECT athlete_id, if(activity_count > 1, 'multi', 'single') AS day_kind, count(*) AS day_count,
       count(ctl - provider_ctl) AS ctl_days,
       mean(abs(ctl - provider_ctl)) AS mean_abs_ctl_diff,
       max(abs(ctl - provider_ctl)) AS max_abs_ctl_diff,
       count(atl - provider_atl) AS atl_days,
       mean(abs(atl - provider_atl)) AS mean_abs_atl_diff,
       max(abs(atl - provider_atl)) AS max_abs_atl_diff
FROM fitness_fatigue_form JOIN daily_load USING (athlete_id, calendar_date)
GROUP BY ALL
