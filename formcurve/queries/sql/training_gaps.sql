-- uses: tracked_days
SELECT athlete_id, min(calendar_date) AS gap_start, max(calendar_date) AS gap_end,
       count(*)::INT AS gap_days
FROM (
    SELECT *, count_if(is_active_day) OVER (PARTITION BY athlete_id ORDER BY calendar_date) AS run
    FROM tracked_days
)
WHERE NOT is_active_day
GROUP BY athlete_id, run
HAVING gap_days >= 28 AND gap_end < $as_of
