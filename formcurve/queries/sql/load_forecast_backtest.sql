-- uses: load_baseline_forecasts, tracked_days
SELECT athlete_id, baseline, count(*) - count(forecast) AS null_forecasts,
       mean(abs(daily_training_load - forecast)) AS mae_all,
       mean(abs(daily_training_load - forecast)) FILTER (is_active_day) AS mae_active_days,
       mean(abs(daily_training_load - forecast)) FILTER (NOT is_active_day) AS mae_inactive_days
FROM (
    SELECT load_baseline_forecasts.*, is_active_day
    FROM load_baseline_forecasts JOIN tracked_days USING (athlete_id, calendar_date)
)
UNPIVOT INCLUDE NULLS (
    forecast FOR baseline IN (pred_zero, pred_persistence, pred_trailing7, pred_atl_lag1)
)
WHERE in_holdout
GROUP BY athlete_id, baseline
