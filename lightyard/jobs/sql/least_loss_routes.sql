WITH RECURSIVE fibers AS (
    SELECT from_device, to_device, CAST(floor(loss_db * 100 + 0.5) AS BIGINT) AS loss
    FROM current_links
    WHERE isfinite(loss_db) AND loss_db >= 0
), best (device_id, route) USING KEY (device_id) AS (
    SELECT device_id, CAST([0, 0] AS BIGINT[]) FROM devices
    WHERE kind = 'ofs' AND port_count = (SELECT max(port_count) FROM devices WHERE kind = 'ofs')
    UNION ALL
    SELECT to_device, min([best.route[1] + loss, best.route[2] + 1])
    FROM best
    JOIN fibers ON from_device = best.device_id
    LEFT JOIN recurring.best AS known ON known.device_id = to_device
    WHERE known.route IS NULL OR [best.route[1] + loss, best.route[2] + 1] < known.route
    GROUP BY to_device
)
SELECT device_id, route[1] AS loss_centi_db, CAST(route[2] AS INTEGER) AS n_links FROM best
