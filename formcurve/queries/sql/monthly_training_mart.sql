-- uses: period_training
SELECT * EXCLUDE (period) RENAME (period_start AS "month", tracked_days AS days_in_month)
FROM period_training
WHERE period = 'month'
