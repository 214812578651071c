SELECT start_device, start_port, coalesce(first_slot, -1) AS first_slot, last_slot,
       end_device, end_port, latest.polled_at, n_unmeasured, loss_db AS fiber_loss_db,
       mean_attenuation AS channel_loss_db, loss_db + mean_attenuation AS total_loss_db,
       loss_db + max_attenuation AS worst_loss_db
FROM traced_paths
JOIN devices ON devices.device_id = end_device AND kind = 'wss'
LEFT JOIN (SELECT device_id, max(polled_at) AS polled_at FROM clean_spectra GROUP BY ALL) AS latest
       ON latest.device_id = end_device
LEFT JOIN channel_runs AS runs
       ON runs.device_id = end_device AND runs.polled_at = latest.polled_at
      AND port_number = end_port
WHERE ending = 'fiber'
