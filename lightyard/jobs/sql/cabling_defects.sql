WITH checked AS (
    SELECT from_device, from_port, to_device, to_port,
           a.device_id IS NULL OR b.device_id IS NULL AS unknown_device,
           from_port NOT BETWEEN a.port_count + 1 AND 2 * a.port_count AS no_such_egress,
           to_port NOT BETWEEN 1 AND b.port_count AS no_such_inlet,
           count(*) OVER (PARTITION BY to_device, to_port) > 1 AS shared_inlet,
           from_device = to_device AS same_device,
           (isfinite(loss_db) AND loss_db >= 0) IS NOT TRUE AS unmeasured
    FROM current_links
    LEFT JOIN devices AS a ON a.device_id = from_device
    LEFT JOIN devices AS b ON b.device_id = to_device
)
SELECT * EXCLUDE (applies)
FROM checked UNPIVOT (applies FOR defect IN (
    unknown_device, no_such_egress, no_such_inlet, shared_inlet, same_device, unmeasured
))
WHERE applies
