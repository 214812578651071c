-- From every hop, each hop that can be reached, once.
WITH RECURSIVE walked AS (
    SELECT hop AS origin, hop, [hop] AS visited FROM hops
    UNION ALL
    SELECT origin, successor, list_append(visited, successor)
    FROM walked JOIN hops USING (hop)
    WHERE successor IS NOT NULL AND NOT list_contains(visited, successor)
)
SELECT origin, first.device_id AS start_device, first.port_in AS start_port,
       origin NOT IN (SELECT successor FROM hops WHERE successor IS NOT NULL) AS is_path,
       len(visited) AS n_visited, hops.*
FROM walked JOIN hops USING (hop) JOIN hops AS first ON first.hop = origin
