-- uses: dated_activities
SELECT location_id, min(calendar_date) AS start_date, $delivered_through AS end_date,
       ($delivered_through - min(calendar_date) + 1)::INT AS days_needed
FROM dated_activities JOIN athletes USING (athlete_id)
WHERE location_id IS NOT NULL AND calendar_date <= $delivered_through
GROUP BY location_id
