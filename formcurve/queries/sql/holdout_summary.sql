-- uses: tracked_days
SELECT athlete_id, count(*) AS total_days,
       max(calendar_date) - 89 AS holdout_start, max(calendar_date) AS holdout_end,
       count(*) FILTER (recent) AS holdout_days,
       count(*) FILTER (recent AND is_active_day) AS holdout_active_days,
       mean(is_active_day::INT) AS active_rate_all,
       holdout_active_days / holdout_days AS active_rate_holdout
FROM (SELECT *, $as_of - calendar_date < 90 AS recent FROM tracked_days)
GROUP BY athlete_id
