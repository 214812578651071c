WITH polls AS (
    SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY polled_at) AS poll_no
    FROM (SELECT DISTINCT device_id, polled_at FROM slot_settings)
), earlier AS (
    SELECT device_id, poll_no + 1 AS poll_no, slot, port_number AS old_port, loss AS old_attenuation
    FROM slot_settings JOIN polls USING (device_id, polled_at)
), later AS (
    SELECT device_id, poll_no, slot, port_number AS new_port, loss AS new_attenuation
    FROM slot_settings JOIN polls USING (device_id, polled_at)
)
SELECT device_id, polled_at, slot,
       CASE WHEN old_port IS NULL THEN 'lit'
            WHEN new_port IS NULL THEN 'blocked'
            WHEN old_port <> new_port THEN 'rerouted'
            WHEN abs(new_attenuation - old_attenuation) >= 0.5 THEN 'retuned' END AS change_kind,
       old_port, new_port, old_attenuation, new_attenuation
FROM earlier FULL JOIN later USING (device_id, poll_no, slot) JOIN polls USING (device_id, poll_no)
WHERE poll_no > 1 AND change_kind IS NOT NULL
