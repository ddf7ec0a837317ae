-- uses: label_segments
SELECT activity_id, athlete_id, activity_date,
       (activity_date - min(activity_date) OVER (PARTITION BY athlete_id))::INT AS days_since_start
FROM label_segments
WHERE segment = 'post'
