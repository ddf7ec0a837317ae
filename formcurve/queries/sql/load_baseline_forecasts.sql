-- uses: fitness_fatigue_form
SELECT athlete_id, calendar_date, daily_training_load,
       0::DOUBLE AS pred_zero,
       lag(daily_training_load) OVER history AS pred_persistence,
       if(row_number() OVER history > 7, sum(daily_training_load) OVER last_week / 7, NULL)
           AS pred_trailing7,
       lag(atl) OVER history AS pred_atl_lag1,
       $as_of - calendar_date < 90 AS in_holdout
FROM fitness_fatigue_form
WINDOW history AS (PARTITION BY athlete_id ORDER BY calendar_date),
       last_week AS (history ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
