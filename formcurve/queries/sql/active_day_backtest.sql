-- uses: active_day_baseline_forecasts
SELECT athlete_id, baseline,
       count(*) FILTER (forecast AND is_active_day) AS tp,
       count(*) FILTER (forecast AND NOT is_active_day) AS fp,
       count(*) FILTER (NOT forecast AND is_active_day) AS fn,
       count(*) FILTER (NOT forecast AND NOT is_active_day) AS tn,
       (tp + tn) / count(*) AS accuracy,
       tp / nullif(tp + fp, 0) AS "precision",
       tp / nullif(tp + fn, 0) AS recall,
       2 * "precision" * recall / nullif("precision" + recall, 0) AS f1
FROM active_day_baseline_forecasts
UNPIVOT (forecast FOR baseline IN (clf_majority, clf_persistence, clf_trailing7_rate, clf_dow_rate))
WHERE in_holdout
GROUP BY athlete_id, baseline
