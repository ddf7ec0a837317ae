-- uses: activity_diary
SELECT athlete_id, date_trunc('month', activity_date)::DATE AS "month",
       mean(efficiency_factor) AS mean_efficiency_factor,
       mean(decoupling) AS mean_decoupling,
       mean(weighted_avg_watts) AS mean_weighted_avg_watts
FROM activity_diary
WHERE athlete_id IS NOT NULL AND activity_date >= DATE '2026-03-01'
GROUP BY ALL
