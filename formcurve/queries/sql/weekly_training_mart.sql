-- uses: period_training
SELECT * EXCLUDE (period) RENAME (period_start AS week_start, tracked_days AS days_in_week)
FROM period_training
WHERE period = 'week'
