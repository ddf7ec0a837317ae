-- uses: activity_diary
SELECT DISTINCT athlete_id, metric, date_trunc('month', activity_date)::DATE AS "month",
       count(*) OVER (PARTITION BY athlete_id, metric, date_trunc('month', activity_date))
           AS month_count,
       count(*) OVER history AS total_count,
       min(activity_date) OVER history AS first_date,
       max(activity_date) OVER history AS last_date
FROM activity_diary
UNPIVOT (value FOR metric IN (efficiency_factor, decoupling, weighted_avg_watts))
WHERE athlete_id IS NOT NULL AND activity_date IS NOT NULL
WINDOW history AS (PARTITION BY athlete_id, metric)
