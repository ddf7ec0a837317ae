-- uses: tracked_days
SELECT athlete_id, calendar_date, is_active_day,
       if(row_number() OVER history > 7, count_if(is_active_day) OVER last_week / 7, NULL)
           AS trailing7_active_rate,
       mean(is_active_day::INT) OVER (
           PARTITION BY athlete_id, isodow(calendar_date) ORDER BY calendar_date
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
       ) AS dow_active_rate,
       false AS clf_majority,
       lag(is_active_day, 1, false) OVER history AS clf_persistence,
       (trailing7_active_rate >= 0.5) IS TRUE AS clf_trailing7_rate,
       (dow_active_rate >= 0.5) IS TRUE AS clf_dow_rate,
       $as_of - calendar_date < 90 AS in_holdout
FROM tracked_days
WINDOW history AS (PARTITION BY athlete_id ORDER BY calendar_date),
       last_week AS (history ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
