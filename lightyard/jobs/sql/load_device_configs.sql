SELECT device_id, kind, device_name, xml_namespace, content_type, poll_url,
       CASE WHEN config IS NULL THEN 'unreadable'
            WHEN poll_url IS NULL THEN 'no_url'
            WHEN device_name IS NULL THEN 'no_name'
            ELSE 'ok' END AS verdict
FROM device_configs
