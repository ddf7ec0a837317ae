-- uses: dated_activities
SELECT activity_id, athlete_id, calendar_date AS activity_date,
       CASE WHEN calendar_date >= DATE '2026-03-01' THEN 'post'
            WHEN calendar_date BETWEEN DATE '2025-09-01' AND DATE '2025-12-31' THEN 'pre'
       END AS segment
FROM dated_activities
