SELECT *, CASE topic WHEN 'OFS_telemetry' THEN 'ofs_profile' ELSE 'wss_profile' END AS target_table
FROM message_elements
WHERE topic = 'OFS_telemetry' AND port_in IS NOT NULL AND port_out IS NOT NULL
   OR topic = 'WSS_16000A_telemetry' AND port_number > 0 AND frequency IS NOT NULL
