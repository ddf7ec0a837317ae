SELECT * EXCLUDE (raw_json) FROM weather_raw
