-- uses: load_seed
SELECT athlete_id, seed_date + unnest(range($as_of - seed_date + 1))::INT AS calendar_date
FROM load_seed
