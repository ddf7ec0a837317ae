-- uses: fitness_fatigue_form
SELECT * FROM fitness_fatigue_form
