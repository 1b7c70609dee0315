SELECT impact.vehicle_id, impact.timestamp AS collision_time, damage,
    lamp.timestamp AS warning_time, type AS warning_type
FROM (FROM collision WHERE {{is_timely}}) AS impact
LEFT JOIN (FROM warning_light WHERE {{is_timely}}) AS lamp
    ON lamp.vehicle_id = impact.vehicle_id
    AND lamp.timestamp BETWEEN impact.timestamp AND impact.timestamp + INTERVAL 10 MINUTE
