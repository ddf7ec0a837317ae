-- uses: load_baseline_forecasts
WITH errors AS (
    SELECT athlete_id, (($as_of - calendar_date) // 90)::INT AS fold, baseline,
           mean(abs(daily_training_load - forecast)) AS mae
    FROM (SELECT * FROM load_baseline_forecasts WHERE pred_trailing7 + pred_atl_lag1 IS NOT NULL)
    UNPIVOT (forecast FOR baseline IN (pred_zero, pred_persistence, pred_trailing7, pred_atl_lag1))
    GROUP BY ALL
)
SELECT fold, baseline, count(*) AS athlete_count, mean(mae) AS mean_mae,
       count(*) FILTER (mae <= lowest + 1e-9) AS best_count
FROM (SELECT *, min(mae) OVER (PARTITION BY athlete_id, fold) AS lowest FROM errors)
GROUP BY ALL
