WITH RECURSIVE edges AS (
    SELECT from_device AS device_id, to_device AS peer FROM current_links
    UNION
    SELECT to_device, from_device FROM current_links
), reached AS (
    SELECT device_id, device_id AS origin
    FROM (SELECT device_id FROM devices UNION SELECT device_id FROM edges)
    UNION
    SELECT peer, origin FROM reached JOIN edges USING (device_id) WHERE peer > origin
), members AS (
    SELECT device_id, min(origin) AS island_id FROM reached GROUP BY ALL
), islands AS (
    SELECT island_id, count(DISTINCT device_id) AS n_devices, count(link_id) AS n_links
    FROM members LEFT JOIN current_links ON from_device = device_id
    GROUP BY ALL
)
SELECT * FROM members JOIN islands USING (island_id)
