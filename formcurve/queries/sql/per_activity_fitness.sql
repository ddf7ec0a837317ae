-- uses: fitness_fatigue_form, load_seed, dated_activities
WITH days AS (
    SELECT athlete_id, calendar_date,
           list(coalesce(training_load, 0) ORDER BY start_date_local, activity_id) AS loads
    FROM date_spine LEFT JOIN dated_activities USING (athlete_id, calendar_date)
    GROUP BY ALL
), histories AS (
    SELECT *, (list(loads) OVER (PARTITION BY athlete_id ORDER BY calendar_date))[2:] AS later_days
    FROM days JOIN load_seed USING (athlete_id)
)
SELECT athlete_id, calendar_date, ctl, atl,
       list_reduce([seed_ctl] || flatten(later_days), lambda y, x: y + (x - y) / 42)
           AS stepwise_ctl,
       list_reduce([seed_atl] || flatten(later_days), lambda y, x: y + (x - y) / 7)
           AS stepwise_atl,
       len(list_filter(later_days, lambda steps: len(steps) > 1)) AS multi_activity_days
FROM histories JOIN fitness_fatigue_form USING (athlete_id, calendar_date)
