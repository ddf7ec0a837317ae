-- uses: yearly_daily_summary, yearly_activity_summary
SELECT athlete_id, year(year_start)::INT AS "year",
       * EXCLUDE (athlete_id) REPLACE (coalesce(total_activities, 0) AS total_activities)
FROM yearly_daily_summary LEFT JOIN yearly_activity_summary USING (athlete_id, year_start)
