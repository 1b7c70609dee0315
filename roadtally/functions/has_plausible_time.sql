folder_date - (timestamp + INTERVAL 9 HOUR)::DATE BETWEEN 0 AND 30
