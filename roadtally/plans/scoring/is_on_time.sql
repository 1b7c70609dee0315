-- The row arrived on its own local day.
folder_date = (timestamp + INTERVAL 9 HOUR)::DATE
