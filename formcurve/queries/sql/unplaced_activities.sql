SELECT activity_id, athlete_id, start_date_local,
       CASE WHEN athlete_id IS NULL THEN 'no_athlete'
            WHEN start_date_local IS NULL THEN 'no_start'
            WHEN start_date_local::DATE > $as_of THEN 'future_date'
            WHEN athlete_id NOT IN (SELECT athlete_id FROM athletes) THEN 'unlisted_athlete'
            WHEN athlete_id IN (SELECT athlete_id FROM athletes WHERE location_id IS NULL)
                THEN 'no_location'
       END AS problem
FROM activities_raw
WHERE athlete_id IS NULL OR start_date_local IS NULL OR start_date_local::DATE > $as_of
   OR athlete_id NOT IN (SELECT athlete_id FROM athletes WHERE location_id IS NOT NULL)
