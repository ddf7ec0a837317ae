-- uses: fitness_fatigue_form
WITH habits AS (
    SELECT athlete_id, 'habit' AS scenario, isodow(calendar_date) AS day_number,
           mean(daily_training_load) AS usual_load
    FROM fitness_fatigue_form
    WHERE $as_of - calendar_date < 28
    GROUP BY ALL
), future AS (
    SELECT athlete_id, scenario, ctl AS ctl_now, atl AS atl_now,
           $as_of + unnest(range(1, 29))::INT AS calendar_date
    FROM (SELECT *, unnest(['rest', 'habit']) AS scenario FROM fitness_fatigue_form) present
    WHERE present.calendar_date = $as_of
), planned AS (
    SELECT *, coalesce(usual_load, 0) AS assumed_load,
           list(coalesce(usual_load, 0))
               OVER (PARTITION BY athlete_id, scenario ORDER BY calendar_date) AS loads
    FROM (SELECT *, isodow(calendar_date) AS day_number FROM future)
    LEFT JOIN habits USING (athlete_id, scenario, day_number)
), folded AS (
    SELECT *, list_reduce([ctl_now] || loads, lambda y, x: y + (x - y) / 42) AS ctl,
           list_reduce([atl_now] || loads, lambda y, x: y + (x - y) / 7) AS atl
    FROM planned
)
SELECT athlete_id, scenario, calendar_date, assumed_load, ctl, atl,
       lag(ctl - atl, 1, ctl_now - atl_now)
           OVER (PARTITION BY athlete_id, scenario ORDER BY calendar_date) AS tsb
FROM folded
