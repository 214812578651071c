WITH paths AS (
    SELECT origin, start_device, count(*) AS n_hops, list(DISTINCT device_id) AS crossed
    FROM walks
    WHERE is_path
    GROUP BY ALL
)
SELECT device_id, count(*) AS n_paths,
       count(*) FILTER (start_device <> device_id) AS n_transit_paths,
       len(list_distinct(flatten(list(crossed)))) - 1 AS n_other_devices,
       CAST(max(n_hops) AS INTEGER) AS longest_path
FROM (SELECT *, unnest(crossed) AS device_id FROM paths)
GROUP BY ALL
