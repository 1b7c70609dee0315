SELECT DISTINCT * EXCLUDE (folder_date) FROM sudden_acceleration WHERE {{is_timely}}
