-- The row names its vehicle and arrived on its own local day or within the next seven.
vehicle_id IS NOT NULL AND folder_date - (timestamp + INTERVAL 9 HOUR)::DATE BETWEEN 0 AND 7
