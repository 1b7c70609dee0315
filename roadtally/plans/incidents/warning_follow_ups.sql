WITH reports AS (
    SELECT *, count(*) OVER (PARTITION BY type) AS of_type FROM ({{warning_reports}})
)
SELECT earlier.type AS first_type, later.type AS next_type,
    count(DISTINCT (earlier.vehicle_id, earlier.timestamp)) AS followed_reports,
    count(DISTINCT earlier.vehicle_id) AS vehicles,
    max(earlier.of_type) AS first_reports, followed_reports / first_reports AS share
FROM reports AS earlier
JOIN reports AS later ON later.vehicle_id = earlier.vehicle_id AND later.type != earlier.type
    AND later.timestamp > earlier.timestamp
    AND later.timestamp <= earlier.timestamp + INTERVAL 24 HOUR
GROUP BY 1, 2
