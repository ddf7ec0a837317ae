-- uses: date_spine
WITH models(model, kind) AS (
    VALUES ('activities', 'view'), ('diary', 'view'), ('weather', 'view'), ('body_log', 'view'),
           ('load_series', 'table'), ('daily', 'table'), ('weekly', 'table'), ('monthly', 'table'),
           ('yearly', 'table')
), model_rows(model, row_date) AS (
    SELECT unnest(['activities', 'diary']), start_date_local::DATE FROM activities_raw
    UNION ALL SELECT 'weather', weather_date FROM weather_raw
    UNION ALL SELECT 'body_log', log_date FROM body_log_raw
    UNION ALL SELECT unnest(['load_series', 'daily']), calendar_date FROM date_spine
    UNION ALL
    SELECT period || 'ly', date_trunc(period, calendar_date)::DATE
    FROM (SELECT *, unnest(['week', 'month', 'year']) AS period FROM date_spine)
    GROUP BY 1, 2, athlete_id
)
SELECT models.model, kind, count(model_rows.model) AS row_count,
       min(row_date) AS first_date, max(row_date) AS last_date
FROM models LEFT JOIN model_rows ON models.model = model_rows.model
GROUP BY ALL
