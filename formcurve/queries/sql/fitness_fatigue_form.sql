-- uses: load_seed, tracked_days
WITH histories AS (
    SELECT *,
           list(daily_training_load) OVER (PARTITION BY athlete_id ORDER BY calendar_date) AS loads
    FROM tracked_days JOIN load_seed USING (athlete_id)
), folded AS (
    SELECT athlete_id, calendar_date, daily_training_load,
           list_reduce([seed_ctl] || loads[2:], lambda y, x: y + (x - y) / 42) AS ctl,
           list_reduce([seed_atl] || loads[2:], lambda y, x: y + (x - y) / 7) AS atl
    FROM histories
)
SELECT *, lag(ctl - atl) OVER (PARTITION BY athlete_id ORDER BY calendar_date) AS tsb FROM folded
