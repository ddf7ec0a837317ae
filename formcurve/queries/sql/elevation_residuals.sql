-- uses: activity_form
WITH fitted AS (
    SELECT activity_id, athlete_id, elevation_gain_m, avg_speed_kph, tsb,
           count(*) OVER own >= 3 AND count(DISTINCT elevation_gain_m) OVER own > 1 AS has_line,
           avg_speed_kph - regr_intercept(avg_speed_kph, elevation_gain_m) OVER own
               - regr_slope(avg_speed_kph, elevation_gain_m) OVER own * elevation_gain_m
               AS speed_left,
           tsb - regr_intercept(tsb, elevation_gain_m) OVER own
               - regr_slope(tsb, elevation_gain_m) OVER own * elevation_gain_m AS tsb_left
    FROM activity_form
    WHERE elevation_gain_m + avg_speed_kph + tsb IS NOT NULL
    WINDOW own AS (PARTITION BY athlete_id)
)
SELECT * EXCLUDE (has_line, speed_left, tsb_left),
       if(has_line, if(abs(speed_left) < 1e-9, 0, speed_left), NULL) AS speed_residual,
       if(has_line, if(abs(tsb_left) < 1e-9, 0, tsb_left), NULL) AS tsb_residual
FROM fitted
