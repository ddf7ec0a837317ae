-- uses: dated_activities
SELECT athlete_id, calendar_date, count_if(activity_type = 'Ride') > 0 AS went_outside
FROM dated_activities
WHERE activity_type IN ('Ride', 'VirtualRide')
GROUP BY ALL
