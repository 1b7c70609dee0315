-- Realtime readings taken while moving in gear D.
SELECT * FROM ({{moving_readings}}) WHERE gear_position_mode = 'D'
